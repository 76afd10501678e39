"""Small test corpora. All texts, addresses, numbers and credentials in them are synthetic."""

import random

import numpy as np
from hypothesis import HealthCheck, settings
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from homeledger.llm.tokens import tokenizer_path
from tests.compare import table

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Generate the same examples on every run, regardless of machine load.
deterministic_settings = settings(
    max_examples=300,
    derandomize=True,
    deadline=None,
    suppress_health_check=[HealthCheck.too_slow],
)

_COMMON_WORDS = {
    "en": "the of and to a in is that for it".split(),
    "de": "der die und in den von zu das mit sich".split(),
}
_SYLLABLES = "ba ko ri sten mu lä dor pe ni tha gu el".split()

# Edge cases covering nulls, whitespace, Unicode, control characters and special tokens.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\v\f ",
    "one",
    "Two words",
    "İstanbul ÀÉÎ ΣΊΣΥΦΟΣ straße",
    "café and café, naïve no-break em　wide   x",
    "🏠🏠 家は高い。 🇵🇹 \U0010ffff",
    "nul\x00byte \x1c\x1f \x85 next",
    "it's  they'll\n\n\n  we'd 'LL don't've   ",
    "a <|endoftext|>  <|endoftext|>!<|endoftext|><|startoftext|> <|endof",
    "aaaaaaaaa ........... 0000000 \n\n\n\n\n ababababab",
    '# a hash sign is id 2, and a quote " is id 1',
    "recent letters: a࢏b ꟎1 \U00010940 Ᲊx",
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "key id row data hash count salt rank piece length start offset ids host cohort page payload "
    "digest language words split spans found passages mentions leader node _rank _circle _least"
).split()


def generate_text(seed, num_words=120, language="en"):
    """Generate synthetic text in which about a third of the words are the language's stop words."""
    rng = random.Random(seed)

    def generate_word():
        if rng.random() < 0.35:
            return rng.choices(_COMMON_WORDS[language], range(10, 0, -1))[0]
        return "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))

    sentence_lengths = [
        min(10, num_words - offset) for offset in range(0, num_words, 10)
    ]
    return " ".join(
        " ".join(generate_word() for _ in range(n)).capitalize() + "."
        for n in sentence_lengths
    )


def documents(spark, rows, num_partitions=2):
    """Create a documents DataFrame from (doc_id, text) or (doc_id, text, lang) rows."""
    full_rows = [
        (doc_id, text, *(lang or ["en"]), "test", text and len(text) or 0)
        for doc_id, text, *lang in rows
    ]
    return table(spark, full_rows, DOCUMENT_SCHEMA).coalesce(num_partitions)


def with_conflicting_columns(df):
    return df.withColumns({name: F.lit("mine") for name in CONFLICTING_COLUMNS})


def load_reference_tokenizer(file_name):
    return Tokenizer.from_file(tokenizer_path(file_name))


def reference_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def unpacked(ids):
    return np.frombuffer(ids, "<u4").tolist()


def pack_token_ids(ids):
    return np.array(ids, "<u4").tobytes()
