"""Synthetic training data to bootstrap a secret scanner until a team has labelled enough findings of its own.

All values are randomly generated or built from dictionary words. None is, or ever was, a real credential.
"""

import random
import string
import uuid
from collections.abc import Collection

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from reelpulse.llm.secret_candidates import find_candidates

_SCHEMA = "kind string, value string, before string, after string, path string, is_secret boolean"
_HEX = "0123456789abcdef"
_ALPHANUMERIC = string.ascii_letters + string.digits
_BASE64 = _ALPHANUMERIC + "+/"

# Provider token formats as (prefix, body alphabet, body length).
_PROVIDERS = (
    ("AKIA", string.ascii_uppercase + string.digits, 16),
    ("ghp_", _ALPHANUMERIC, 36),
    ("glpat-", _ALPHANUMERIC, 20),
    ("xoxb-", _ALPHANUMERIC + "-", 48),
    ("sk_live_", _ALPHANUMERIC, 24),
    ("AIza", _ALPHANUMERIC + "_-", 35),
)
_ASSIGNMENTS = (
    '{} = "{}"',
    "{} = '{}'",
    "{}={}",
    "{}: {}",
    '"{}": "{}",',
    "export {}={}",
    "{} = {}",
)
_SECRET_NAMES = tuple(
    "token api_key apiKey secret client_secret access_token auth_token secret_key key".split()
)
_SECRET_PREFIXES = ("Authorization: Bearer", "the api key is", "secret")
_PASSWORD_NAMES = ("password", "db_password", "passwd", "pwd", "passphrase")
_NON_SECRET_NAMES = ("public_key", "cache_key", "key_id", "token_hash", "key_checksum")
_DIGEST_PREFIXES = (
    "commit",
    "sha256:",
    "sha1 =",
    "checksum",
    "md5",
    "integrity",
    "etag:",
    "revision",
    "request id",
)
_PLACEHOLDERS = (
    "your_{}_here",
    "<your-{}>",
    "${{{}_value}}",
    "os.environ[{}]",
    "settings.{}",
    "get_{}(request)",
    "example-{}",
    "changeme",
    "[REDACTED]",
    "0123456789abcdef",
    "abcdefghijklmnopqrstuvwxyz",
)
_SETTINGS_PATHS = (
    ".env",
    "config/production.yml",
    "deploy/settings.py",
    "app.properties",
)
_HARMLESS_PATHS = (
    "docs/readme.md",
    "tests/fixtures/client.py",
    "examples/.env.template",
    "package.lock",
    "CHANGELOG",
)
_NEUTRAL_PATHS = (
    "",
    "src/client.js",
    "forum/thread",
    "pages/index.html",
    "notes.txt",
    "main.go",
)


def generate_synthetic_findings(
    spark: SparkSession, dictionary: Collection[str], n_snippets: int = 3000
) -> DataFrame:
    """Return labelled candidates from ``n_snippets`` generated snippets, half with a realistic fake credential."""
    generator = _SnippetGenerator(dictionary)
    findings = []
    for index in range(n_snippets):
        is_secret = index % 2 == 0
        value, line = generator.secret() if is_secret else generator.false_alarm()
        for _, candidate in find_candidates(
            f"{generator.prose()} {line} {generator.prose()}", generator.path(is_secret)
        ):
            if not is_secret or candidate.value in value or value in candidate.value:
                findings.append(candidate._asdict() | {"is_secret": is_secret})
    return spark.createDataFrame(pa.Table.from_pylist(findings), _SCHEMA)


class _SnippetGenerator:
    """Generates values and the lines that contain them, using a fixed seed for reproducibility."""

    def __init__(self, dictionary: Collection[str]):
        self._random = random.Random(0)
        self._pick = self._random.choice
        self._dictionary = sorted(dictionary)

    def prose(self) -> str:
        return self._pick((str.lower, str.capitalize, str.upper))(
            self._phrase(" ", 0, 6)
        )

    def path(self, is_secret: bool) -> str:
        typical_paths = _SETTINGS_PATHS if is_secret else _HARMLESS_PATHS
        return self._pick(
            2 * _NEUTRAL_PATHS + _SETTINGS_PATHS + _HARMLESS_PATHS + 2 * typical_paths
        )

    def secret(self) -> tuple[str, str]:
        match self._random.randrange(12):
            case 0 | 1:
                prefix, alphabet, length = self._pick(_PROVIDERS)
                return self._bare_or_assigned(prefix + self._draw(alphabet, length))
            case 2:
                lengths = (33, self._random.randint(40, 200), 43)
                return self._bare_or_assigned(
                    "eyJ"
                    + ".".join(self._draw(_ALPHANUMERIC, size) for size in lengths)
                )
            case 3:
                label = self._pick(("", "RSA ", "EC ", "OPENSSH ")) + "PRIVATE KEY-----"
                body = (
                    self._draw(_BASE64, 64) for _ in range(self._random.randint(1, 3))
                )
                return self._within(
                    "{}", "\n".join([f"-----BEGIN {label}", *body, f"-----END {label}"])
                )
            case 4:
                return self._within(
                    "postgres://service:{}@db.invalid/app", self._password()
                )
            case 5:
                return self._within(self._pick(_SECRET_PREFIXES) + " {}", self._key())
            case 6 | 7:
                return self._assigned(_PASSWORD_NAMES, self._password())
        return self._assigned(_SECRET_NAMES, self._key())

    def false_alarm(self) -> tuple[str, str]:
        match self._random.randrange(12):
            case 0:
                prefix, _, length = self._pick(_PROVIDERS)
                return self._bare_or_assigned(
                    prefix + (self._pick(("X", "0", "EXAMPLE")) * length)[:length]
                )
            case 1:
                template = self._pick(
                    (
                        "postgres://user:{}@db.invalid/app",
                        "Authorization: Bearer {}",
                        "Basic {}",
                    )
                )
                return self._within(
                    template, self._pick((self._placeholder(), self._phrase("", 1, 2)))
                )
            case 2 | 3:
                return self._within(self._pick(_DIGEST_PREFIXES) + " {}", self._key())
            case 4:
                identifier = str(uuid.UUID(int=self._random.getrandbits(128)))
                return self._within(
                    "{}",
                    self._pick(
                        (
                            identifier,
                            self._draw(_HEX, 40),
                            self._draw(string.digits, 26),
                        )
                    ),
                )
            case 5 | 6:
                phrase = self._pick((str.lower, str.upper, str.capitalize, str.title))(
                    self._phrase(" ", 4, 7)
                )
                return self._within(
                    "{}", phrase.replace(" ", self._pick(("", "", "_", "-", "/")))
                )
            case 7:
                syllables = (
                    self._pick(self._dictionary)[: self._random.randint(2, 3)]
                    for _ in range(12)
                )
                return self._within(
                    "{}",
                    self._pick((str.lower, str.upper, str.title))("".join(syllables)),
                )
            case 8:
                return self._assigned(_NON_SECRET_NAMES, self._key())
            case 9:
                return self._assigned(
                    (*_SECRET_NAMES, "author", "keywords"),
                    self._phrase(self._pick("_.-"), 1, 3),
                )
        return self._assigned(_SECRET_NAMES + _PASSWORD_NAMES, self._placeholder())

    def _key(self) -> str:
        alphabet = self._pick((_HEX, _HEX, _HEX.upper(), _ALPHANUMERIC, _BASE64))
        return self._draw(
            alphabet, self._pick((self._random.randint(12, 31), 20, 32, 40, 48, 64))
        )

    def _password(self) -> str:
        memorable = (
            self._phrase("", 1, 2).title()
            + self._draw(string.digits, 3)
            + self._pick("!#%*_")
        )
        return self._pick(
            (
                memorable,
                self._draw(_ALPHANUMERIC + "!#%*_", self._random.randint(10, 24)),
                self._key(),
            )
        )

    def _placeholder(self) -> str:
        templated = self._pick((str.lower, str.upper))(
            self._pick(_PLACEHOLDERS).format(self._pick(_SECRET_NAMES))
        )
        return self._pick(
            (
                templated,
                templated,
                templated,
                self._pick("xX*0") * self._random.randint(8, 40),
            )
        )

    def _assigned(self, names: tuple[str, ...], value: str) -> tuple[str, str]:
        name = self._pick((str, str, str.upper))(self._pick(names))
        return value, self._pick(_ASSIGNMENTS).format(name, value)

    def _bare_or_assigned(self, value: str) -> tuple[str, str]:
        return self._pick(((value, value), self._assigned(_SECRET_NAMES, value)))

    @staticmethod
    def _within(template: str, value: str) -> tuple[str, str]:
        return value, template.format(value)

    def _draw(self, alphabet: str, length: int) -> str:
        return "".join(self._random.choices(alphabet, k=length))

    def _phrase(self, separator: str, min_words: int, max_words: int) -> str:
        return separator.join(
            self._random.choices(
                self._dictionary, k=self._random.randint(min_words, max_words)
            )
        )
