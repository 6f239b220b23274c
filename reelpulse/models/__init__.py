"""Machine learning models for toxicity, alert response, recommendations and user segmentation."""
