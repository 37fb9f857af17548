"""Tests for the corrected and legacy SCD Type 2 conversions."""

import pytest

from barframe.jobs.dimensions import convert_to_scd2
from barframe.operators import dimensions
from barframe.sources.tables import CatalogTable
from tests.samples import day, make_df, make_timestamp, collect_sorted_tuples

VERSIONS_SCHEMA = (
    "load_id long, code string, colour string, load_timestamp timestamp_ntz"
)
DIMENSION_SCHEMA = "code string, colour string, load_timestamp timestamp_ntz, start_date date, end_date date, is_current boolean"
VERSIONING_BY_CODE = dimensions.VersioningSpec(keys=("code",))
COMPARED_COLUMNS = ("code", "colour", *dimensions.VALIDITY_COLUMNS)


@pytest.fixture(scope="module")
def versions(spark):
    rows = [
        (1, "many", "c", make_timestamp(19)),
        (2, "many", "a", make_timestamp(0)),
        (3, "many", "b", make_timestamp(9)),
        (4, "one", "a", make_timestamp(5)),
        (5, None, "a", make_timestamp(3)),
        (6, None, "b", make_timestamp(3)),
    ]
    return make_df(spark, VERSIONS_SCHEMA, rows)


@pytest.fixture(scope="module")
def dimension(spark):
    pairs = [("many", "c"), ("one", "a"), (None, "b"), ("old", "z"), ("old", "z")]
    return make_df(
        spark,
        DIMENSION_SCHEMA,
        [{"code": code, "colour": colour} for code, colour in pairs],
    )


CONVERTED_ROWS = [
    (None, "a", day(3), day(2), False),
    (None, "b", day(3), None, True),
    ("many", "a", day(0), day(8), False),
    ("many", "b", day(9), day(18), False),
    ("many", "c", day(19), None, True),
    ("old", "z", None, None, None),
    ("old", "z", None, None, None),
    ("one", "a", day(5), None, True),
]


def test_in_place_catalog_table_conversion_is_idempotent(
    spark, tmp_path, versions, dimension
):
    dimension.write.saveAsTable("colours")
    for _ in range(2):
        convert_to_scd2(
            versions,
            CatalogTable(spark, "colours", str(tmp_path)),
            ["code"],
            tie_break="load_id",
        )
        assert (
            collect_sorted_tuples(spark.table("colours"), *COMPARED_COLUMNS)
            == CONVERTED_ROWS
        )


def test_duplicate_versions_without_tie_break_yield_one_current_row(
    spark, tmp_path, dimension
):
    versions_df = make_df(
        spark, VERSIONS_SCHEMA, [(0, "one", "a", make_timestamp(1))] * 3
    ).drop("load_id")
    table = CatalogTable(spark, "untied", str(tmp_path))
    table.replace(dimension.filter("code = 'one'"))
    converted_df = convert_to_scd2(versions_df, table, ["code"])
    assert converted_df.columns == dimension.columns
    assert collect_sorted_tuples(converted_df, "is_current") == [
        (False,),
        (False,),
        (True,),
    ]


def test_legacy_conversion_reproduces_known_bugs(versions, dimension):
    assert collect_sorted_tuples(
        dimensions.convert_like_legacy(versions, dimension, VERSIONING_BY_CODE),
        "origin",
        *COMPARED_COLUMNS
    ) == [
        ("dimension", None, "b", None, None, None),
        ("dimension", "many", "c", day(9), None, True),
        ("dimension", "old", "z", None, None, None),
        ("dimension", "old", "z", None, None, None),
        ("dimension", "one", "a", None, None, None),
        ("history", None, "a", day(3), None, False),
        ("history", "many", "a", day(0), day(8), False),
        ("history", "many", "b", day(9), None, False),
        ("single", "one", "a", day(5), None, True),
    ]


def test_input_columns_may_collide_with_temporary_but_not_output_columns(
    versions, dimension
):
    expected = collect_sorted_tuples(
        dimensions.convert_like_legacy(versions, dimension, VERSIONING_BY_CODE)
    )
    versions, dimension = (
        df.withColumnsRenamed({"code": "position", "colour": "origin"})
        for df in (versions, dimension)
    )
    position_spec = dimensions.VersioningSpec(keys=("position",))
    assert (
        collect_sorted_tuples(
            dimensions.convert_like_legacy(
                versions, dimension, position_spec, origin="step"
            )
        )
        == expected
    )
    assert collect_sorted_tuples(
        dimensions.get_superseded_versions(versions, position_spec), "load_id"
    ) == [(2,), (3,), (5,)]
    for input_df in (versions, versions.drop("origin")):
        with pytest.raises(ValueError, match="already has: origin"):
            dimensions.convert_like_legacy(input_df, dimension, position_spec)
    with pytest.raises(ValueError, match="already has: start_date"):
        dimensions.with_validity(
            versions.withColumnsRenamed({"origin": "Start_Date"}), position_spec
        )


def test_as_of_lookup_returns_one_row_per_key_from_first_load_onwards(
    versions, dimension
):
    as_of_df = dimensions.get_rows_as_of(
        dimensions.convert_to_type2(versions, dimension, VERSIONING_BY_CODE),
        [day(2), day(3), day(9)],
    )
    assert collect_sorted_tuples(as_of_df, "as_of_date", "code", "colour") == [
        (day(2), "many", "a"),
        (day(3), None, "b"),
        (day(3), "many", "a"),
        (day(9), None, "b"),
        (day(9), "many", "b"),
        (day(9), "one", "a"),
    ]


def test_audit_detects_overlap_between_any_two_validity_intervals(spark):
    intervals_by_code = {
        "sound": [(0, 4), (5, 4), (5, None)],
        "touching": [(0, 5), (5, None)],
        "same start": [(1, 1), (1, None)],
        "across an inverted row": [(0, 9), (3, 2), (7, None)],
    }
    rows = [
        {
            "code": code,
            "start_date": day(start),
            "end_date": end and day(end),
            "is_current": end is None,
        }
        for code, intervals in intervals_by_code.items()
        for start, end in intervals
    ]
    invalid_keys_df = dimensions.find_invalid_keys(
        make_df(spark, DIMENSION_SCHEMA, [*rows, {"code": None, "is_current": True}]),
        ["code"],
    )
    assert dict(collect_sorted_tuples(invalid_keys_df, "code", "has_overlap")) == {
        None: False,
        "touching": True,
        "same start": True,
        "across an inverted row": True,
    }
