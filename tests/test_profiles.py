"""Tests that compare approximate, sketch-based profiles with exact results."""

from bisect import bisect_left, bisect_right

from merchfeed.audits.profiles import QUANTILES, find_frequent_values, profile_fields
from merchfeed.queries import audits
from tests.support import sql

CELLS_WITH_SEASON_SQL = (
    "mat_cells JOIN workbooks ON id = magtemplates_id AND seasons_id IS NOT NULL"
)


def test_field_profile(spark, medium_dir):
    exact = sql(
        medium_dir,
        f"""SELECT seasons_id, fields_id, count(*), count(v), max(length(v)), count(DISTINCT v)
            FROM (SELECT *, nullif(fieldvalue, '') AS v FROM {CELLS_WITH_SEASON_SQL}) GROUP BY ALL""",
    ).fetchall()
    estimated = audits.approx_field_profile(spark, medium_dir).collect()

    for row, expected in zip(sorted(estimated), sorted(exact), strict=True):
        assert row[:-1] == expected[:-1]
        assert abs(row.distinct_values - expected[-1]) <= max(2, 0.05 * expected[-1])


def test_field_profile_handles_high_cardinality_and_all_null_fields(spark):
    cells = spark.range(2_000_000).selectExpr(
        "1L AS magtemplates_id",
        "id % 2 AS fields_id",
        "if(id % 2 = 0, string(id), null) AS fieldvalue",
    )
    workbooks = spark.range(1, 2).selectExpr("id", "id AS seasons_id")
    populated_field, null_field = sorted(profile_fields(cells, workbooks).collect())

    assert abs(populated_field.distinct_values - 1_000_000) <= 50_000
    assert (null_field.filled, null_field.max_length, null_field.distinct_values) == (
        0,
        None,
        0,
    )


def test_lead_time_quantiles(spark, medium_dir):
    exact = sql(
        medium_dir,
        f"""SELECT seasons_id, fields_id, list_sort(list(epoch(modified_date - create_date)))
            FROM {CELLS_WITH_SEASON_SQL} WHERE fields_id IN (184, 185, 186) AND fieldvalue <> ''
            AND modified_date >= create_date GROUP BY ALL""",
    ).fetchall()
    estimated = audits.approx_adoption_lead_time(spark, medium_dir).collect()

    for row, (season_id, field_id, lead_times) in zip(
        sorted(estimated), sorted(exact), strict=True
    ):
        assert row[:3] == (season_id, field_id, len(lead_times))
        tolerance = 0.01 * len(lead_times) + 1
        for name, quantile in QUANTILES.items():
            min_rank = bisect_left(lead_times, row[name]) + 1
            max_rank = bisect_right(lead_times, row[name])
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(lead_times)
                <= max_rank + tolerance
            )


def test_frequent_values(spark, medium_dir):
    exact = sql(
        medium_dir,
        """SELECT fields_id, fieldvalue, count(*), sum(count(*)) OVER (PARTITION BY fields_id)
           FROM mat_cells WHERE fieldvalue <> '' GROUP BY fields_id, fieldvalue""",
    ).fetchall()
    rows = audits.approx_frequent_values(spark, medium_dir).collect()
    rows_by_key = {row[:2]: row for row in rows}

    assert len(rows_by_key) == len(rows)
    for field_id, value, value_count, filled_count in exact:
        if row := rows_by_key.pop((field_id, value), None):
            assert row.filled == filled_count and value_count >= 0.001 * filled_count
            assert abs(row.estimate - value_count) <= 0.001 * filled_count
        else:
            assert value_count < 0.002 * filled_count
    assert not rows_by_key


def test_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    value_expr = "CASE WHEN id % 500 = 0 THEN 'often' WHEN id % 1001 = 0 THEN 'rare' ELSE string(id) END"
    cells = spark.range(1_000_000).selectExpr(
        "1 AS fields_id", f"{value_expr} AS fieldvalue"
    )

    (row,) = find_frequent_values(cells).collect()
    assert row.fieldvalue == "often" and abs(row.estimate - 2000) <= 1000
