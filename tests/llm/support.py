"""Small test corpora and reference implementations of the corpus operators."""

from __future__ import annotations

import itertools
import os
import random
import subprocess
import sys
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from ledgerloom.sql import load_expected_sql

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "  Two\tWORDS\r\n",
    "no break here\x1f\x85 \x00 ok",
    "ÄÖÜ İstanbul ΟΔΟΣ é ́x 😀😀 日本語",
    "it's <|endoftext|>x <|ENDOFTEXT|> 'll 12345 a.b,c",
    "x" * 70_000,
]


def table(spark, schema, rows):
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    ).coalesce(2)


def documents(spark, rows):
    return table(spark, "doc_id BIGINT, text STRING", rows)


def with_conflicting_columns(df, *names):
    """Add columns whose names collide with those used by the operators."""
    return df.withColumns(
        {
            name: lit("mine")
            for name in (*names, "count", "row", "unwanted_id", "_key_hash")
        }
    )


def collect_by_id(df, key="doc_id"):
    rows = df.toArrow().to_pylist()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}


def stored(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_expected_sql(query, data_dir):
    with duckdb.connect() as connection:
        for name in ("documents", "pages"):
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(load_expected_sql(query)).to_arrow_table().to_pylist()


def measure_peak_memory_mb(code_lines):
    """Return the peak RSS in MB of a subprocess running `code_lines`, with one random 10 MB base64 string in `texts`."""
    setup_line = "texts = pa.array([base64.b64encode(random.Random(1).randbytes(7_500_000)).decode()])"
    report_line = (
        "print(re.search('VmHWM:(.*)kB', open('/proc/self/status').read())[1])"
    )
    script = "\n".join(
        [
            "import base64, random, re, numpy as np, pyarrow as pa",
            setup_line,
            *code_lines,
            report_line,
        ]
    )
    return (
        int(
            subprocess.check_output(
                [sys.executable, "-c", script], cwd=Path(__file__).parents[2]
            )
        )
        // 1024
    )


def random_text(seed, num_words, vocab_size=50_000):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def apply_random_edits(text, seed, num_edits):
    rng, words = random.Random(seed), text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def reference_words(text):
    return [word.decode() for word in (text or "").encode().split()]


@cache
def _tokenizer(name):
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], name)))


def reference_token_ids(text, name="word_bpe_49k.json", suffix_ids=(2,)):
    return [
        *_tokenizer(name).encode(text or "", add_special_tokens=False).ids,
        *suffix_ids,
    ]


def reference_shingles(text, width):
    words = (text or "").encode().lower().split()
    return frozenset(
        b" ".join(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    )


def reference_similar_pairs(shingle_sets, threshold_pct):
    """Map each ID pair that meets the Jaccard threshold to its intersection and union sizes, by brute force."""
    pairs = {}
    for (left_id, left_set), (right_id, right_set) in itertools.combinations(
        sorted(shingle_sets.items()), 2
    ):
        if left_set and 100 * min(len(left_set), len(right_set)) >= threshold_pct * max(
            len(left_set), len(right_set)
        ):
            intersection_size = len(left_set & right_set)
            if 100 * intersection_size >= threshold_pct * (
                union_size := len(left_set) + len(right_set) - intersection_size
            ):
                pairs[left_id, right_id] = (intersection_size, union_size)
    return pairs


def reference_components(shingle_sets, threshold_pct):
    groups = {doc_id: {doc_id} for doc_id in shingle_sets}
    for left_id, right_id in reference_similar_pairs(shingle_sets, threshold_pct):
        if groups[left_id] is not groups[right_id]:
            groups.update(
                dict.fromkeys(merged := groups[left_id] | groups[right_id], merged)
            )
    return {doc_id: min(group) for doc_id, group in groups.items()}
