"""Synthetic documents for testing the corpus operators."""

import os
import random
from functools import cache
from pathlib import Path

from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lacuna.llm.queries import VOCABULARY_FILE
from tests.support import frame

DOCUMENT_SCHEMA = "doc_id bigint, text string, source string"
SYLLABLES = "ba de fi go hu ja ke li mo nu pa re si to vu wa xe yo zu ñé ßö ça".split()

# Column names the operators use internally, added to inputs to test for name collisions.
CONFLICTING_COLUMNS = (
    "key row spans edited score predicted fingerprint component_id start end offset length ids seed place block "
    "digest size first original owner repository license notices findings target shard next copies _salt _kept"
).split()


def generate_words(count, seed):
    rng = random.Random(seed)
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(count)]


def generate_text(word_count, seed):
    return " ".join(generate_words(word_count, seed))


def make_edge_case_rows():
    """Return rows covering nulls in every column, blank and very long texts, and duplicate rows and IDs."""
    return [
        (1, None, "a"),
        (2, "", None),
        (3, " \t\r\n ", "a"),
        (None, generate_text(70, "no id"), "b"),
        (None, None, None),
        (4, generate_text(80, "twice"), "b"),
        (4, generate_text(80, "twice"), "b"),
        (5, generate_text(60, "one of two"), "c"),
        (5, generate_text(60, "the other"), "c"),
        (-(2**63), "Ünï cödé 😀 中文 \0 <|endoftext|> it's  ", "c"),
        (2**63 - 1, generate_text(90_000, "very long"), "d"),
    ]


def documents(spark, rows):
    return frame(spark, DOCUMENT_SCHEMA, rows)


def with_conflicting_columns(df):
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


@cache
def plain_tokenizer(name=VOCABULARY_FILE):
    tokenizer = Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], name)))
    tokenizer.encode_special_tokens = True
    return tokenizer


def get_reference_token_ids(text, eos_token_id, name=VOCABULARY_FILE):
    """Encode the full text directly with the tokenizers library and append the EOS token ID."""
    return [
        *plain_tokenizer(name).encode(text or "", add_special_tokens=False).ids,
        eos_token_id,
    ]
