from pyspark.sql.functions import col

from linepulse.toolkit.salting import number_rows, salted_join, with_group_summary
from linepulse.toolkit.small_tables import create_local_dataframe
from tests.comparing import assert_same_rows

ROWS = [(id_, 0 if id_ % 3 == 0 else id_ % 50) for id_ in range(600)]


def test_salted_join_matches_left_join(spark):
    df = create_local_dataframe(spark, "id INT, key INT", ROWS)
    names = {0: "hot", 7: "cold", 99: "absent"}
    joined_df = salted_join(
        df,
        create_local_dataframe(spark, "key INT, name STRING", names.items()),
        "key",
        spread_by="id",
    )
    assert_same_rows(
        joined_df.collect(), [(key, id_, names.get(key)) for id_, key in ROWS]
    )


def test_group_summary_adds_first_value_and_group_size_to_each_row(spark):
    result_df = with_group_summary(
        create_local_dataframe(spark, "id INT, key INT", ROWS),
        "key",
        col("id"),
        spread_by="id",
    )
    ids_by_key = {
        key: [id_ for id_, row_key in ROWS if row_key == key] for _, key in ROWS
    }
    assert_same_rows(
        result_df.collect(),
        [(key, id_, ids_by_key[key][0], len(ids_by_key[key])) for id_, key in ROWS],
    )


def test_row_numbers_are_contiguous_and_ordered_by_tier(spark):
    numbered_df = number_rows(
        create_local_dataframe(spark, "id INT, key INT", ROWS),
        ["key"],
        col("id") % 2,
        "id",
        "place",
    )
    hot_key_rows = sorted(
        (row.place, row.id % 2) for row in numbered_df.collect() if row.key == 0
    )
    assert hot_key_rows == list(
        enumerate(sorted(id_ % 2 for id_, key in ROWS if key == 0))
    )
