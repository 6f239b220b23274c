"""Synthetic text data for tests."""

import random

TEXTS_SCHEMA = "doc_id long, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "a",
    "It's we'll DON'T 'RE ?!'s 12345 3.14",
    "  leading,  double and trailing  ",
    "Café Café İstanbul ΟΔΟΣ Straße ǅ ﬁ",
    "no break wide\u0085next\x1cfile​zero line",
    "日本語のテキスト 한국어 हिन्दी العربية ½ ² Ⅷ",
    "😀👩‍👩‍👧 🇩🇪\x00�",
    "before<|endoftext|>after <|startoftext|><|ENDOFTEXT|>",
    "a" * 5000,
    "very long text " * 8000,
]


def generate_random_words(num_words, seed):
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(3, 9)))
        for _ in range(num_words)
    ]


def prose(num_words, seed):
    return " ".join(generate_random_words(num_words, seed))
