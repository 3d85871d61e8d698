from collections import Counter

import pyarrow.parquet as pq
import pytest

from tillmark.llm import cli


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)


def test_shard_writes_each_document_once(small_data, corpus, tmp_path):
    assert cli.main(["shard", small_data, str(tmp_path / "out"), "--shards", "3"]) == 0
    rows = pq.read_table(tmp_path / "out").to_pylist()
    assert Counter((row["doc_id"], row["text"]) for row in rows) == Counter(corpus)
    assert {row["shard"] for row in rows} == {0, 1, 2}


def test_pack_writes_full_length_sequences(small_data, corpus, tmp_path):
    assert cli.main(["pack", small_data, str(tmp_path / "out")]) == 0
    rows = pq.read_table(tmp_path / "out").to_pylist()
    assert all(len(row["token_ids"]) == 4 * row["tier"] for row in rows)
    assert {doc_id for row in rows for doc_id in row["doc_ids"]} == dict(corpus).keys()


@pytest.mark.parametrize("job", [*cli.TABLE_JOBS, "shard"])
def test_missing_table_reports_error_and_writes_no_output(job, tmp_path, capsys):
    assert cli.main([job, str(tmp_path), str(tmp_path / "out")]) == 1
    assert ".parquet" in capsys.readouterr().err and not (tmp_path / "out").exists()
