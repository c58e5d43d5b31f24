"""Tests for reporting API response files. All reports, valid or malformed, are synthetic."""

import gzip
import json
import random
from collections import defaultdict

import pytest

from formcheck.sources.json_parts import split_into_parts, read_segments
from formcheck.sources.report_api import ALLOW_DUPLICATE_KEYS_CONF, load_api_reports
from formcheck.sources.responses import (
    read_flattened_tables,
    flatten_api_responses,
    load_api_response_files,
    read_responses,
)
from tests.results import as_multiset
from tests.tables import pull_rows, write_tables


def write_response(response_dir, file_name, *reports):
    response_dir.mkdir(exist_ok=True)
    (response_dir / file_name).write_text(json.dumps(reports, indent=2))
    return str(response_dir)


def test_flattens_unknown_nested_keys_into_typed_columns(spark, tmp_path):
    nested = {"a": {"b": {"c": {"d": {"e": {"f": {"g": {"h": {"i": 7}}}}}}}}}
    lines = [
        {"Id": 1, "ID": "x", "Mode": {"Text": "Bus"}},
        None,
        {},
        {"Id": 2, "Mode": "é🚌"},
    ]
    first_report = {
        "ReportId": 2**63 - 1,
        "Share": 12.0,
        "Huge": 2**63,
        "Open": True,
        "Mixed": "12",
        "Tags": [1, {"k": None}],
        "Never": None,
        "odd `name`.x": 'say "hi"\n',
        "_report_no": 5,
        "Fleet/Cars": {"Data": lines},
        "Idle": {"Data": []},
        "NoTable": {"Data": 5, "Empty": {}},
        **nested,
    }
    second_report = {
        "ReportId": 2**63 - 1,
        "Share": 1,
        "Mixed": 12,
        "Fleet/Cars": {"Data": [{"Id": 3}]},
    }
    response_dir = write_response(
        tmp_path / "in", "monday.json", first_report, second_report, {}
    )

    summary_df = flatten_api_responses(spark, response_dir, str(tmp_path))
    assert sorted(summary_df.collect()) == [
        ("Fleet/Cars", "ID", "string", 4, 1, 1.0),
        ("Fleet/Cars", "Id", "bigint", 4, 3, 6.0),
        ("Fleet/Cars", "Mode", "string", 4, 1, 2.0),
        ("Fleet/Cars", "Mode.Text", "string", 4, 1, 3.0),
        ("reports", "Huge", "double", 3, 1, 2.0**63),
        ("reports", "Mixed", "json", 3, 2, None),
        ("reports", "NoTable.Data", "bigint", 3, 1, 5.0),
        ("reports", "Open", "boolean", 3, 1, None),
        ("reports", "ReportId", "bigint", 3, 2, 2.0**64),
        ("reports", "Share", "double", 3, 2, 13.0),
        ("reports", "Tags", "json", 3, 1, None),
        ("reports", "_report_no", "bigint", 3, 1, 5.0),
        ("reports", "a.b.c.d.e.f.g.h.i", "bigint", 3, 1, 7.0),
        ("reports", "odd `name`.x", "string", 3, 1, 9.0),
    ]
    assert spark.conf.get(ALLOW_DUPLICATE_KEYS_CONF, None) is None

    tables = read_flattened_tables(spark, str(tmp_path))
    assert tables["Idle"].isEmpty()
    assert dict(tables["reports"].dtypes)["a.b.c.d.e.f.g.h.i"] == "bigint"
    joined_df = tables["Fleet/Cars"].join(
        tables["reports"], ["_file_path", "_report_no"]
    )
    assert as_multiset(
        joined_df.select("_line_no", "Id~2", "Mixed", "Tags").collect()
    ) == as_multiset(
        [
            (line_no, line_id, '"12"', '[1,{"k":null}]')
            for line_no, line_id in ((1, 1), (3, None), (4, 2))
        ]
        + [(1, 3, "12", None)]
    )


def test_malformed_files_are_quarantined_intact_and_yield_no_reports(spark, tmp_path):
    malformed_payloads = [
        b'[{"Id": 1}, {"Id": 2',
        b'[{"Id": 1}',
        b'[{"Id": 1},]',
        b'[{"Id": 1}] trailing',
        b'[{"Id": 1}], [{"Id": 2}]',
        b'[{"Id": 1}], ["x"]]',
        b'[{"Id": 1}, 2]',
        b'[{"Id": 1}, null]',
        b"[{'Id': 1}]",
        b'[{"Id": NaN}]',
        b'[{"Id": "\xff"}]',
        b'{"Id": 1}',
        b" ",
    ]
    for i, content in enumerate(malformed_payloads):
        (tmp_path / f"{i}.json").write_bytes(content)
    (tmp_path / "none.json").write_text("[]")
    (tmp_path / "good.json.gz").write_bytes(
        gzip.compress(b'\xef\xbb\xbf [{"Id": 1.0},\n{}]\n')
    )

    reports_df, quarantine_df = read_responses(spark, str(tmp_path))
    assert sorted(reports_df["report_no", "report_json"].collect()) == [
        (1, '{"Id":1.0}'),
        (2, "{}"),
    ]
    quarantined_files = {
        row.file_path.rpartition("/")[2]: row.content for row in quarantine_df.collect()
    }
    assert quarantined_files == {
        f"{i}.json": content for i, content in enumerate(malformed_payloads)
    }


def test_large_files_are_parsed_in_parts_regardless_of_formatting(
    spark, settings, tmp_path
):
    settings({"spark.sql.files.maxPartitionBytes": "5000"})
    rng = random.Random(1)
    tokens = ["{", "}", '"', "\\", "},{", "[", "]", "\n", "é🚌", "a"]
    texts = ["".join(rng.choices(tokens, k=rng.randrange(9))) for _ in range(200)]
    input_reports = [
        {"n": i, text: {"Data": [{"a": text}, {}]}} for i, text in enumerate(texts)
    ]
    input_reports[70] = {"long": "{" * 900}
    single_line_json = json.dumps(input_reports, ensure_ascii=False).encode()
    valid_files = {
        "line.json": single_line_json,
        "marked.json": b"\xef\xbb\xbf" + json.dumps(input_reports, indent=1).encode(),
        "packed.json.gz": gzip.compress(single_line_json),
    }
    malformed_files = {
        "cut.json": b"\xef\xbb\xbf" + single_line_json[:-1],
        "brace.json": single_line_json + b"{",
        "twice.json": single_line_json + b"," + single_line_json,
        "bare.json": single_line_json[1:],
        "commas.json": single_line_json.replace(b'}, {"n"', b'} {"n"'),
        "number.json": single_line_json.replace(b'{"n": 150', b'7, {"n": 150'),
        "bytes.json": single_line_json.replace(b'"n": 150', b'"\xff": 150'),
    }
    for file_name, content in {**valid_files, **malformed_files}.items():
        (tmp_path / file_name).write_bytes(content)

    reports_df, quarantine_df = read_responses(spark, str(tmp_path), part_bytes=200)
    reports_by_file = defaultdict(dict)
    quarantined_files = defaultdict(bytes)
    for row in reports_df.collect():
        reports_by_file[row.file_path.rpartition("/")[2]][row.report_no] = json.loads(
            row.report_json
        )
    for path, _, content in sorted(quarantine_df.collect()):
        quarantined_files[path.rpartition("/")[2]] += content
    assert reports_by_file == dict.fromkeys(
        valid_files, dict(enumerate(input_reports, 1))
    )
    assert reports_df.count() == reports_df.select("pull_id").distinct().count() == 600
    assert quarantined_files == malformed_files

    parts = split_into_parts(
        read_segments(spark, f"{tmp_path}/line.json", 200)
    ).collect()
    assert max(len(part.text) for part in parts) < 1500 < len(single_line_json) / 8


def test_only_successful_rerun_replaces_tables(spark, stop_at, tmp_path):
    old_dir = write_response(
        tmp_path / "old", "a.json", {"Id": 1, "Gone": {"Data": [{"Id": 1}]}}
    )
    (tmp_path / "old/cut.json").write_text("[{")
    new_dir = write_response(tmp_path / "new", "a.json")
    (tmp_path / "new/a.json").write_text('[{"Id": 1, "Id": 2, "Name": "x"}]')

    flatten_api_responses(spark, old_dir, str(tmp_path))
    with stop_at("tables/reports"):
        flatten_api_responses(spark, new_dir, str(tmp_path))
    with pytest.raises(ValueError, match="over 1 columns"):
        flatten_api_responses(spark, new_dir, str(tmp_path), max_columns=1)
    assert set(read_flattened_tables(spark, str(tmp_path))) == {"reports", "Gone"}
    assert (
        spark.read.parquet(f"{tmp_path}/flat_responses/version=0/quarantine").count()
        == 1
    )

    flatten_api_responses(spark, new_dir, str(tmp_path))
    (reports_df,) = read_flattened_tables(spark, str(tmp_path)).values()
    assert reports_df["Id", "Name"].collect() == [(2, "x")]


def test_report_arrays_load_same_rows_as_individual_pulls(spark, tmp_path):
    report = {
        "ReportId": 7,
        "ReportLastModifiedDate": "11/6/2023 5:36:09 PM",
        "Submitter": {"Office": {"City": "Évora", "District": 4}},
    }
    reports = [report, report, {"Organization": 'Cedar "Care-A-Van"'}]
    response_dir = write_response(tmp_path / "in", "a.json", *reports)
    file_rows = load_api_response_files(
        spark, response_dir, f"{tmp_path}/out"
    ).collect()
    table_df = load_api_reports(
        spark, write_tables(tmp_path, api_reports=pull_rows(*reports))
    )
    assert as_multiset(row[1:] for row in file_rows) == as_multiset(
        row[1:] for row in table_df.collect()
    )
    assert len({row.pull_id for row in file_rows}) == 3
