import runpy

import pytest

from tests.llm.corpus import make_documents


def run_cli(monkeypatch, *args):
    monkeypatch.setattr("sys.argv", ["formcheck.llm", *args])
    runpy.run_module("formcheck.llm", run_name="__main__")


def test_job_accepts_options_and_saves_result(spark, tmp_path, monkeypatch):
    rows = [(1, "first\nfooter"), (2, "second\nfooter")]
    make_documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    options = [
        "--data-dir",
        str(tmp_path),
        "--min-lines",
        "1",
        "--save",
        f"{tmp_path}/result",
    ]
    run_cli(monkeypatch, "deduplicated_lines", *options)
    result = spark.read.parquet(f"{tmp_path}/result").select("doc_id", "text")
    assert sorted(result.collect()) == [(1, "first\nfooter"), (2, "second")]


def test_help_lists_only_corpus_jobs(monkeypatch, capsys):
    with pytest.raises(SystemExit):
        run_cli(monkeypatch, "--help")
    help_text = capsys.readouterr().out
    assert "near_duplicate_report" in help_text
    assert "service_check_report" not in help_text
