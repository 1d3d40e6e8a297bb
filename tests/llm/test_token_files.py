"""Round-trip tests for counting tokens in flat binary files."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from barmill.llm.token_files import count_tokens, list_token_files

SEPARATOR = 0x0101


@pytest.mark.parametrize(("id_bytes", "block_tokens"), [(2, 7), (4, 1 << 20)])
def test_finds_documents_across_block_boundaries(
    spark, tmp_path, id_bytes, block_tokens
):
    # File name -> (document lengths, number of tokens after the last separator).
    layouts = {
        "a b%.bin": ([6, 0, 0, 300, 4, 7], 0),
        "open.bin": ([13], 20),
        "bare.bin": ([], 14),
        "none.bin": ([], 0),
    }
    expected = []
    for name, (lengths, tail_length) in layouts.items():
        ids = []
        for doc_index, length in enumerate(lengths + [tail_length] * bool(tail_length)):
            expected.append(
                (name, doc_index, len(ids), length, doc_index < len(lengths))
            )
            # When adjacent, these two ids contain the separator's bytes at an unaligned offset.
            ids += ([0x0100, 0x0001] * length)[:length] + [SEPARATOR] * (
                doc_index < len(lengths)
            )
        (tmp_path / name).write_bytes(
            np.array(ids, f"<u{id_bytes}").tobytes() + b"\x01" * bool(tail_length)
        )
    files_df = list_token_files(spark, str(tmp_path))
    invalid_df = spark.createDataFrame(
        pa.table({"path": [None, "/absent"], "length": [8, None]})
    )
    input_df = (
        files_df.union(files_df)
        .union(invalid_df)
        .withColumns({"first": lit("own"), "ends": lit("own")})
    )
    actual = count_tokens(input_df, SEPARATOR, id_bytes, block_tokens).collect()
    assert sorted((row.path.rpartition("/")[2], *row[1:]) for row in actual) == sorted(
        expected
    )


def test_empty_directory_returns_no_rows(spark, tmp_path):
    assert (
        count_tokens(list_token_files(spark, str(tmp_path)), SEPARATOR).collect() == []
    )
