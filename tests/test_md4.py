import shutil
import subprocess

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, col, explode, lit

from claimflow.functions.md4 import md4_hex, md4_hex_batch

# Test vectors from RFC 1320.
RFC_DIGESTS = {
    "": "31d6cfe0d16ae931b73c59d7e0c089c0",
    "a": "bde52cb31de33e46245e05fbdbd6fb24",
    "abc": "a448017aaf21d8525fc10ae87aa6729d",
    "message digest": "d9130a8164549fe818874806e1c7014b",
    "abcdefghijklmnopqrstuvwxyz": "d79e1c308aa5bbcdeea8ed63df412da9",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789": "043f8582f241db351ce627e153e7f0e4",
    "1234567890" * 8: "e33b4ddc9c38f2199c3e7b164fcc0536",
}


def compute_digests(texts: list[str | None]) -> list[str | None]:
    return md4_hex_batch(pa.array(texts, pa.string())).to_pylist()


def test_digests_match_rfc_test_vectors():
    assert compute_digests(list(RFC_DIGESTS)) == list(RFC_DIGESTS.values())


@pytest.mark.parametrize(
    "text", ["x" * size for size in (55, 56, 63, 64, 119, 120, 5000)] + ["Ä保険\0😀"]
)
def test_block_boundaries_and_multibyte_text_match_openssl(text):
    if shutil.which("openssl") is None:
        pytest.skip("needs openssl")
    command = [
        "openssl",
        "dgst",
        "-md4",
        "-r",
        "-provider",
        "legacy",
        "-provider",
        "default",
    ]
    result = subprocess.run(command, input=text.encode(), capture_output=True)
    if result.returncode:
        pytest.skip("needs the legacy provider of openssl")
    assert compute_digests([text]) == [result.stdout.split()[0].decode()]


@pytest.mark.parametrize("texts", [[], [None], [None, None], ["", None]])
def test_handles_empty_and_null_inputs(texts):
    assert compute_digests(texts) == [RFC_DIGESTS.get(text) for text in texts]


@settings(deadline=None, database=None, max_examples=50)
@given(st.lists(st.none() | st.text(max_size=150), max_size=8), st.integers(0, 8))
def test_digest_is_independent_of_other_rows_in_batch(texts, start):
    sliced = pa.array(texts, pa.string())[start:]
    assert md4_hex_batch(sliced).to_pylist() == [
        compute_digests([text])[0] for text in texts[start:]
    ]


def test_column_function_runs_on_executors(spark):
    texts_df = spark.range(1).select(
        explode(array(lit("abc"), lit(None))).alias("text")
    )
    assert [row[0] for row in texts_df.select(md4_hex(col("text"))).collect()] == [
        RFC_DIGESTS["abc"],
        None,
    ]
