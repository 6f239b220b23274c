"""A toxicity classifier trained on moderator labels, using logistic regression on hashed text features."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    lit,
    lower,
    regexp_extract_all,
)

from reelpulse.operators.calibration import filter_labelled_reviews
from reelpulse.operators.rows import select_constants, explode_parameter_grid

_NUM_FEATURES = 2**16

# Tokens may contain symbols used to obfuscate insults, as in "id*ot" or "l.o.s.e.r".
_TOKEN = r"[\p{L}\p{N}]++(?:[*@._$][\p{L}\p{N}]++)*+"
_WORD_PREFIX = r" \S{4}(?=\S{3})"
_WORD_SUFFIX = r"(?<=\S{3})\S{4} "
_WORD_PAIR = r" (?=(\S++ \S++))"


def train(
    reviews: DataFrame, path: str, regularisation: float = 0.001, iterations: int = 25
) -> None:
    """Fit the classifier on reviews that have both text and a label, and save it to a new ``path``.

    With no such reviews, the model scores every text 0.5, which counts as non-toxic.
    """
    examples = filter_labelled_reviews(reviews).select(
        "comment_text", col("is_toxic").cast("double").alias("label")
    )
    if examples.isEmpty():
        examples = select_constants(
            reviews.sparkSession,
            explode_parameter_grid(comment_text=[""], label=[0, 1]),
        )
    estimator = LogisticRegression(
        family="binomial",
        regParam=regularisation,
        maxIter=iterations,
        standardization=False,
        tol=1e-4,
    )
    estimator.fit(_with_features(examples)).save(path)


class ModelScorer:
    """Scores batch or streaming comments with the toxicity probability from a saved classifier."""

    def __init__(self, path: str):
        self._model = LogisticRegressionModel.load(path)

    def __call__(self, comments: DataFrame) -> DataFrame:
        scored = self._model.transform(_with_features(comments))
        return scored.select(
            *comments.columns, vector_to_array("probability")[1].alias("toxicity_score")
        )


def _with_features(df: DataFrame) -> DataFrame:
    """Add ``features``, a hashed binary vector of the text's unigrams, bigrams, word prefixes and word suffixes.

    Prefixes and suffixes let the model recognise compound slang built from known parts.
    """
    padded_text = col("_spaced")

    def extract_all(pattern: str, group: int = 0) -> Column:
        return regexp_extract_all(padded_text, lit(pattern), group)

    terms = concat(
        "_tokens",
        extract_all(_WORD_PAIR, 1),
        extract_all(_WORD_PREFIX),
        extract_all(_WORD_SUFFIX),
    )
    tokenized = (
        df.withColumn(
            "_tokens", regexp_extract_all(lower("comment_text"), lit(_TOKEN), 0)
        )
        .withColumn("_spaced", concat(lit(" "), array_join("_tokens", " "), lit(" ")))
        .withColumn("_terms", terms)
    )
    hashing_tf = HashingTF(
        inputCol="_terms", outputCol="features", numFeatures=_NUM_FEATURES, binary=True
    )
    return hashing_tf.transform(tokenized).select(*df.columns, "features")
