"""Tests for JSON decoding. Some documents are intentionally malformed."""

import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, when

from decant.plans import scans
from decant.plans.branches import BANK_JSON
from decant.session import materialize
from decant.sources import blocks, read_json, values
from decant.sources.json_files import decode_json
from tests import brute_force
from tests.builders import write_source_file, create_df
from tests.compare import assert_same_rows, collect_rows

DOCUMENTS = [
    (
        "records",
        '[{"a": 1, "b": "1", "c": true, "d": "true", "e": null, "f": [1], "g": "[1]", "h": ""}, {}]',
    ),
    (
        "records",
        ' \n[{"a": 1e999, "b": -1e999, "c": -0.5E-3, "d": 123456789012345678901234567890}]\n',
    ),
    (
        "records",
        r'[{"q\"\\": "\\\"\né🍵", "": "\'", "a": 1, "a": 2}]'.replace("\\'", "'"),
    ),
    (
        "records",
        '[{"a": 1, "b": 2, "a": null, "c": {"x": 1, "x": 2}, "b": "last"}, {"A": 1, "a": 2}]',
    ),
    ("records", '[{"text": "' + "\\n" * 50_000 + '"}]'),
    (
        "records",
        '[{"a": 9007199254740993.0, "b": ": 1e5", "c" :\n-1E+2, "d": {"e": 1e2}, "1e5": 0.30000000000000004}]',
    ),
    (
        "records",
        '[{"deep": ' + "[" * 900 + "]" * 900 + ', "long": ' + "1" * 1100 + "}]",
    ),
    ("records", "[]"),
    ("lines", '{"a": 1}\r\n\r\n \t\n{"a": "x y"}\n{}\n'),
    ("lines", ""),
    (
        "columns",
        '{"a": {"2": 1, "x": null, "10": 3, "2": 4}, "b": {"x": null, "": "5"}, "empty": {}}',
    ),
    ("columns", '{"a": {"gone": 1}, "b": {"0": {"nested": 1}}, "a": {"0": 2}}'),
    ("columns", '{"a": {}}'),
    ("columns", "{}"),
    ("columns", '{"a:": {"0": ":", "1": "b: "}, "c": {"1": "\\":\\""}}'),
    *(
        ("records", text)
        for text in ("", "null", '{"a": 1}', "[1]", "[null]", '["{}"]', "[[]]")
    ),
    *(("records", text) for text in ('[{"a": 1}', '[{"a": "x')),
    *(
        ("records", f'[{{"a": {value}}}]')
        for value in ("NaN", "Infinity", "01", "+1", ".5", "1,")
    ),
    *(("records", f'[{{"a": {value}}}]') for value in ("01e5", "1e", "1.e5", "1e5e5")),
    *(("records", f'[{{"a": {value}}}]') for value in ("'x'", '"\t"', '"\\x"')),
    *(
        ("records", f'[{{"a": 1}}]{suffix}')
        for suffix in (" x", "[]", ",[]", "]", '],"seal":"intact"}', "//")
    ),
    *(
        ("lines", text)
        for text in ('{"a": 1}\n{"a":', '{"a":\n1}', '{"a": 1} {"a": 2}', '{"a": 1},{}')
    ),
    *(("lines", text) for text in ("[{}]", "{}\nnull")),
    *(
        ("columns", text)
        for text in (
            "",
            "[]",
            '{"a": 1}',
            '{"a": null}',
            '{"a": [1]}',
            '{"a": {"0": 1}, "b": "{}"}',
        )
    ),
    ("csv", "[]"),
    (None, "[]"),
]


def assert_matches_stdlib_json(spark, documents):
    expected = [
        brute_force.parse_json_file(file_id, *document)
        for file_id, document in enumerate(documents)
    ]
    rows = [(file_id, *document) for file_id, document in enumerate(documents)]
    decoded_df = materialize(
        decode_json(
            create_df(spark, "file_id bigint, layout string, content string", rows)
        )
    )

    unreadable_ids = {
        file_id
        for (file_id,) in collect_rows(
            decoded_df.filter("error IS NOT NULL").select("file_id")
        )
    }
    assert unreadable_ids == {file.file_id for file in expected if not file.readable}
    readable_df = decoded_df.filter(~decoded_df.file_id.isin(*unreadable_ids))
    assert_same_rows(
        readable_df.select("file_id").distinct(),
        [(file.file_id,) for file in expected if file.readable],
    )
    assert_same_rows(
        readable_df.selectExpr("file_id", "explode(map_values(headers))"),
        [(file.file_id, header) for file in expected for header in file.headers],
    )
    assert_same_rows(
        readable_df.selectExpr("file_id", "explode(records.record_key)"),
        [(file.file_id, key) for file in expected for key in file.records],
    )
    number_col = when(col("kind") == values.NUMBER, values.number(col("value")))
    text_col = values.as_text(col("value"), (values.TEXT, values.BOOLEAN))
    cells_df = blocks.explode_cells(readable_df).select(
        "file_id", "record_key", "key", "kind", number_col, text_col
    )
    assert_same_rows(cells_df, brute_force.extract_json_fields(expected))


def test_edge_case_and_malformed_documents_match_stdlib(spark):
    assert_matches_stdlib_json(spark, DOCUMENTS)


texts = st.text(st.sampled_from("a1 \"'\\\n{}[],:é🍵"), max_size=4)
scalars = (
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(allow_nan=False, allow_infinity=False)
    | texts
)
nested = st.lists(scalars, max_size=2) | st.dictionaries(texts, scalars, max_size=1)
objects = st.dictionaries(texts, scalars | nested, max_size=3)
documents = st.one_of(
    st.tuples(st.just("records"), st.lists(objects, max_size=3).map(json.dumps)),
    st.tuples(
        st.just("lines"), st.lists(objects.map(json.dumps), max_size=3).map("\n".join)
    ),
    st.tuples(
        st.just("columns"), st.dictionaries(texts, objects, max_size=3).map(json.dumps)
    ),
)


@settings(max_examples=3, deadline=None, database=None, derandomize=True)
@given(st.lists(st.tuples(documents, st.integers(0, 40)), min_size=25, max_size=25))
def test_random_valid_and_corrupted_documents_match_stdlib(spark, cases):
    corrupted = [
        (layout, text[:index] + text[index + 1 :])
        for (layout, text), index in cases
        if "\\ud" not in text
    ]
    assert_matches_stdlib_json(spark, [document for document, _ in cases] + corrupted)


def test_scan_reports_unreadable_files_and_continues(warehouse, tmp_path):
    folder = tmp_path / "in"
    write_source_file(folder, 1, '[{"Age": 41}]', "records")
    write_source_file(folder, 2, "", "records")
    write_source_file(folder, 3, b'[{"Age": "\xff"}]', "records")
    write_source_file(folder, 4, "", "lines")
    assert_same_rows(
        scans.scan_json(warehouse, str(folder)), [(1, "0", "Age", "number", 41.0, None)]
    )
    assert_same_rows(
        warehouse.read(scans.UNREADABLE_JSON).select("file_id"), [(2,), (3,)]
    )


def test_detects_header_collisions_across_records(spark):
    content = (
        '[{"Card Type": 1, "%": 2}, {"card_type": null, "Card Type": 3, "Age": 4}]'
    )
    files_df = create_df(
        spark,
        "file_id bigint, layout string, content string",
        [(1, "records", content)],
    )
    expected = [
        ("Card Type", "card_type", "collision"),
        ("card_type", "card_type", "collision"),
        ("%", "", "empty"),
        ("Age", "age", None),
    ]
    assert_same_rows(scans.header_names(BANK_JSON, files_df).drop("file_id"), expected)


def test_read_json_detects_layouts_and_infers_schema_across_files(spark, tmp_path):
    (tmp_path / "a.json").write_text(
        '[{"Client Num": 1, "Limit": 2, "Tags": {"k": "v"}}]'
    )
    (tmp_path / "b.json").write_text(
        '{"client_num": {"7": 2.0}, "limit": {"7": 2.5}, "OK": {"7": true}}'
    )
    (tmp_path / "c.jsonl").write_text(
        '{"tags": {"k": "} {"}, "CLIENT NUM": 3}\n{"tags": "none"}'
    )
    (tmp_path / "d.json").write_text("[]")
    df = read_json(spark, str(tmp_path))
    assert df.dtypes == [
        ("client_num", "bigint"),
        ("limit", "double"),
        ("tags", "string"),
        ("ok", "boolean"),
    ]
    expected = [
        (1, 2.0, '{"k":"v"}', None),
        (2, 2.5, None, True),
        (3, None, '{"k":"} {"}', None),
        (None, None, "none", None),
    ]
    assert_same_rows(df, expected)
    assert_same_rows(
        read_json(spark, f"{tmp_path}/*.jsonl", "lines", "client_num double"),
        [(3.0,), (None,)],
    )


def test_read_json_preserves_all_null_columns_and_column_order(spark, tmp_path):
    (tmp_path / "a.json").write_text(
        '{"Zed": {"0": 1}, "Empty": {"0": null}, "Alpha": {"0": {"n": 1e2}}}'
    )
    (tmp_path / "b.json").write_text('{"Last": {"k": 1}, "Zed": 2}')
    df = read_json(spark, str(tmp_path))
    assert df.columns == ["zed", "empty", "alpha", "last"]
    assert_same_rows(df, [(1, None, '{"n":1e2}', None), (2, None, None, '{"k":1}')])


@pytest.mark.parametrize(
    ("content", "complaint"),
    [
        ('[{"n": 1}', "not valid JSON"),
        ('[{"n": 1.5}]', "does not fit column n"),
        ('[{"n": 1, "N": 2}]', "collide"),
    ],
)
def test_read_json_raises_instead_of_losing_data(spark, tmp_path, content, complaint):
    (tmp_path / "a.json").write_text(content)
    with pytest.raises(Exception, match=complaint):
        read_json(spark, str(tmp_path), schema="n bigint").count()
