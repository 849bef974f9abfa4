"""Test that gold fan-out tasks are sized by their output row count."""

from pyspark.sql.functions import spark_partition_id

from pageloom.model import Field, InheritJoin, LookupJoin, Table, make_template
from pageloom.operators.gold import build_gold
from pageloom.template import NAME
from tests import builders as b

LEVEL_FIELD = Field("Level", "relation", "Levels", LookupJoin({"Name": "LevelsName"}))
TEMPLATE = make_template(
    Table("Companies", (NAME,)),
    Table("Levels", (NAME,)),
    Table("Jobs", (NAME, b.COMPANY_FIELD, LEVEL_FIELD)),
    Table("Offers", (NAME, Field("Job", "relation", "Jobs", InheritJoin()))),
)


def test_small_input_with_high_fanout_is_split_across_partitions(spark):
    forty_links = b.links(*map(str, range(40)))
    pages = [
        b.page("Jobs", f"j{n}", {"Company": forty_links, "Level": forty_links})
        for n in range(100)
    ]
    pages += [b.page("Offers", f"o{n}", {"Job": b.links(f"j{n}")}) for n in range(100)]
    gold_df = build_gold(
        b.make_silver_df(spark, pages), b.make_owners_df(spark), TEMPLATE
    )
    tasks_df = gold_df.select("entity", spark_partition_id().alias("task"))
    partition_counts = tasks_df.groupBy("entity", "task").count().collect()
    for target_entity in ("Jobs", "Offers"):
        sizes = [
            count for entity, _, count in partition_counts if entity == target_entity
        ]
        assert sum(sizes) == 100 * 40**2 and max(sizes) < sum(sizes) / 2
