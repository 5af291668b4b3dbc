"""Small sample corpora. All texts, word lists and insults are synthetic test data."""

import base64
import os
import random
import re
from pathlib import Path

import duckdb
import pyarrow as pa
import sentencepiece
import tiktoken
import tokenizers

from tests.helpers import frame, records
from zonecast.llm.tables import SCHEMAS
from zonecast.llm.vocabulary import RANK_FILE_PATTERN

SYLLABLES = ("ka", "lo", "mi", "ren", "tu", "sa", "ve", "or", "ni", "pe", "dra", "es")
CONFLICTING_COLUMN_NAMES = (
    "row_key document size copies score shard slot node rank repeated kept words hash source_size origin first"
    " _salt _salts n_tokens lang_pred n_shingles component_id toxic weight item_id start host verdict"
).split()


def generate_text(seed, n_words, syllables=SYLLABLES):
    """Generate a text of random words with one to three syllables each."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def replace_random_words(text, seed, n_edits, replacements=None):
    """Replace ``n_edits`` random words in the text, by default with unique words."""
    rng, words = random.Random(seed), text.split(" ")
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = (
            rng.choice(replacements) if replacements else f"edit{seed}x{position}"
        )
    return " ".join(words)


EDGE_CASE_ROWS = [
    (1, None, "xx", "a"),
    (2, "", None, None),
    (3, " \t\n\r\x0b\x0c ", "xx", "a"),
    (4, "one", "xx", "b"),
    (5, "Two  WORDS", None, "b"),
    (6, "two words", "xx", None),
    (7, "12 345 !!! ###", "xx", "é"),
    (8, "漢字 🙂 İstanbul ǅ a\u00a0b \u2028 \x00 ß\n\nßx", "yy", "é"),
    (9, generate_text(1, 120_000), "xx", "a"),
    (10, "x" * 300_000, "xx", "b"),
    *[(11, generate_text(2, 80), "xx", "a")] * 3,
    (11, generate_text(3, 80), "xx", "a"),
    (None, generate_text(2, 80), "xx", "b"),
    (None, generate_text(4, 60), "xx", "b"),
    (None, None, None, None),
    (-(2**63), generate_text(5, 70), "xx", "c"),
    (2**63 - 1, generate_text(5, 70), "xx", "c"),
]


def corpus(spark, rows):
    """Create a multi-partition DataFrame from (doc_id, text, lang, source) rows. Trailing fields are optional."""
    return frame(spark, SCHEMAS["documents"], rows).repartition(3)


def with_conflicting_columns(df):
    return df.selectExpr(
        "*",
        *(f"'extra' AS {name}" for name in CONFLICTING_COLUMN_NAMES),
        "map('k', 1) AS `odd.name`",
    )


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingle_set(words, width):
    if not words:
        return set()
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1))
    }


def load_reference_encoder(name):
    """Return a function that encodes a whole text with the tokenizer's native library."""
    path = Path(os.environ["TOKENIZER_DIR"]) / name
    if path.suffix == ".json":
        tokenizer = tokenizers.Tokenizer.from_file(str(path))
        return lambda text: tokenizer.encode(text, add_special_tokens=False).ids
    if path.suffix == ".model":
        return sentencepiece.SentencePieceProcessor(model_file=str(path)).encode
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, path.read_bytes().splitlines())
    }
    pattern = RANK_FILE_PATTERN
    return tiktoken.Encoding(
        "plain", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def run_corpus_sql(data_dir, sql):
    """Run a DuckDB query against the corpus tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{Path(data_dir) / name}.parquet'"
            )
        return records(pa.table(connection.sql(sql)))
