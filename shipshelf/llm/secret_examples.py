"""Synthetic training data for the secret tagger, for use when no labelled examples are available.

Random credentials in common formats and similar-looking non-secret values are injected into corpus excerpts and small
config files. This avoids collecting real secrets, and the corpus's own vocabulary provides negative examples.
"""

import string
import uuid
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import length, lit, substring

from shipshelf.llm.secret_scan import MOST_EXAMPLES, pattern_spans
from shipshelf.llm.tables import bounded_sample, uniform

_HEX = "0123456789abcdef"
_BASE32 = string.ascii_uppercase + "234567"
_BASE62 = string.ascii_letters + string.digits

# Credential formats that are recognizable without context: (prefix, alphabet, number of random characters).
_CREDENTIAL_FORMATS = (
    ("AKIA", _BASE32, 16),
    ("ASIA", _BASE32, 16),
    ("AIza", _BASE62 + "_-", 35),
    ("ghp_", _BASE62, 36),
    ("glpat-", _BASE62, 20),
    ("hf_", _BASE62, 34),
    ("npm_", _BASE62, 36),
    ("sk-", _BASE62, 48),
    ("sk_live_", _BASE62, 24),
    ("xoxb-", _BASE62, 32),
    ("", _BASE62 + "+/", 40),
    ("", _HEX, 32),
    ("", _HEX, 40),
)
# Config keys with secret and non-secret values.
_SECRET_NAMES = (
    "password passwd pwd pass passphrase db_password secret client_secret secret_key token auth_token access_token "
    "api_key apiKey access_key private_key credential"
).split()
_NON_SECRET_NAMES = "name user host url path port version id request_id color email date mode region timeout title".split()
# Key-value templates for each file extension and for prose.
_CONFIG_TEMPLATES = {
    ".env": "{name}={value}",
    ".ini": "{name} = {value}",
    ".js": "const {name} = '{value}';",
    ".json": '"{name}": "{value}",',
    ".py": '{name} = "{value}"',
    ".sh": 'export {name}="{value}"',
    ".yaml": "{name}: {value}",
}
_PROSE_TEMPLATES = (
    *_CONFIG_TEMPLATES.values(),
    "--{name} {value}",
    "the {name} is {value}",
)
_SECRET_TEMPLATES = (
    "Authorization: Bearer {value}",
    "postgres://admin:{value}@db.example.org/shop",
)

_EXCERPT_CHARACTERS = 120


def generate_synthetic_examples(
    docs_df: DataFrame, num_examples: int = MOST_EXAMPLES, seed: int = 0
) -> DataFrame:
    """Generate ``num_examples`` rows of ``text``, ``file_name`` and ``spans`` from at most that many documents."""
    start = (uniform(seed, "doc_id", lit("excerpt")) * length("text")).cast("int")
    excerpts_df = docs_df.select(
        "doc_id", substring("text", start, _EXCERPT_CHARACTERS).alias("text")
    )
    contexts = [
        (row.text or "").split(" ")[1:-1]
        for row in bounded_sample(excerpts_df, "doc_id", num_examples).collect()
    ]
    contexts, random = contexts or [[]], Random(seed)
    rows = [
        _generate_example(random, contexts[i % len(contexts)])
        for i in range(num_examples)
    ]
    schema = "text string, file_name string, spans array<struct<start int, end int>>"
    return docs_df.sparkSession.createDataFrame(pa.Table.from_pylist(rows), schema)


def _generate_example(random: Random, context_words: list[str]) -> dict:
    """Generate one example, labelling the spans of injected secrets and of any base pattern matches."""
    if random.random() < 0.25:
        extension = random.choice(list(_CONFIG_TEMPLATES))
        segments = [
            segment
            for _ in range(random.randint(2, 5))
            for segment in [*_random_config_entry(random, extension), ("\n", False)]
        ]
    else:
        extension, split_idx = "", random.randint(0, len(context_words))
        prefix = " ".join([*context_words[:split_idx], ""])
        suffix = " ".join(
            [random.choice(["", "", ".", ",", "!"]), *context_words[split_idx:]]
        )
        segments = [(prefix, False), *_random_mention(random), (suffix, False)]
    text, spans = "", []
    for segment, is_secret in segments:
        if is_secret:
            spans.append({"start": len(text), "end": len(text) + len(segment)})
        text += segment
    for span in pattern_spans(text, secret_only=True):
        if all(
            span.end <= existing["start"] or existing["end"] <= span.start
            for existing in spans
        ):
            spans.append({"start": span.start, "end": span.end})
    return {
        "text": text,
        "file_name": "example" + random.choice([extension, ""]),
        "spans": spans,
    }


def _random_mention(random: Random) -> list[tuple[str, bool]]:
    """Generate ``(text, is_secret)`` segments to insert into prose."""
    draw = random.random()
    if draw < 0.2:
        return [(_random_service_credential(random), True)]
    if draw < 0.45:
        return [(_random_non_secret(random), False)]
    if draw < 0.52:
        return [(random.choice(_SECRET_NAMES) + random.choice(["", " is"]), False)]
    if draw < 0.6:
        prefix, suffix = random.choice(_SECRET_TEMPLATES).split("{value}")
        return [
            (prefix, False),
            (_random_generic_secret(random), True),
            (suffix, False),
        ]
    return _random_config_entry(random, "")


def _random_config_entry(random: Random, extension: str) -> list[tuple[str, bool]]:
    is_secret = random.random() < 0.5
    name = random.choice(_SECRET_NAMES if is_secret else _NON_SECRET_NAMES)
    template = _CONFIG_TEMPLATES.get(extension) or random.choice(_PROSE_TEMPLATES)
    prefix, suffix = template.replace(
        "{name}", random.choice([name, name, name.upper()])
    ).split("{value}")
    value = (
        random.choice(
            [_random_service_credential, _random_generic_secret, _random_generic_secret]
        )(random)
        if is_secret
        else _random_non_secret(random)
    )
    return [(prefix, False), (value, is_secret), (suffix, False)]


def _random_string(random: Random, alphabet: str, size: int) -> str:
    return "".join(random.choices(alphabet, k=size))


def _random_word(random: Random) -> str:
    return _random_string(random, string.ascii_lowercase, random.randint(3, 9))


def _random_service_credential(random: Random) -> str:
    """Generate a service credential: either a fixed-format key or a JWT-like token."""
    if random.random() < 0.08:
        return ".".join(
            prefix + _random_string(random, _BASE62, random.randint(24, 48))
            for prefix in ("eyJh", "eyJz", "")
        )
    prefix, alphabet, size = random.choice(_CREDENTIAL_FORMATS)
    return prefix + _random_string(random, alphabet, size)


def _random_generic_secret(random: Random) -> str:
    """Generate a password or key that can only be identified from its context."""
    if random.random() < 0.35:
        return (
            _random_word(random).title()
            + random.choice(["", "", "!", "#", "_", "$"])
            + str(random.randint(1, 9999))
        )
    alphabet = random.choice(
        [
            _HEX,
            _HEX.upper(),
            _BASE32,
            _BASE62,
            _BASE62,
            string.ascii_lowercase + string.digits,
        ]
    )
    return _random_string(random, alphabet, random.randint(10, 44))


def _random_non_secret(random: Random) -> str:
    def random_digits(size: int) -> str:
        return _random_string(random, string.digits, size)

    word = _random_word(random)
    other_word = _random_word(random)
    return random.choice(
        [
            word,
            random_digits(random.randint(1, 8)),
            random_digits(random.randint(10, 19)),
            word + other_word.title() + _random_word(random).title(),
            (word + other_word + _random_word(random)).upper(),
            f"{word}_{other_word}".upper(),
            f"{word}{random_digits(2)}",
            f"v{random_digits(1)}.{random_digits(2)}.{random_digits(1)}",
            f"20{random_digits(2)}-0{random_digits(1)}-1{random_digits(1)}",
            f"+1 ({random_digits(3)}) {random_digits(3)}-{random_digits(4)}",
            f"{word}.{random_digits(2)}@{other_word}{random_digits(1)}.example.org",
            f"https://{word}.example.org/{other_word}/{random_digits(4)}",
            f"/usr/{word}/{other_word}.txt",
            f"#{_random_string(random, _HEX, 6)}",
            ".".join(str(random.randint(0, 255)) for _ in range(4)),
            str(uuid.UUID(int=random.getrandbits(128), version=4)),
        ]
    )
