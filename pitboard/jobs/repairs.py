"""Data repair jobs: standings backfill, driver entity resolution and result revision history."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitboard.functions.cells import number_or_zero
from pitboard.functions.names import match_name
from pitboard.operators.combine import latest_version, union_all
from pitboard.operators.graphs import connected_components
from pitboard.operators.scans import count_before, max_before, min_before, scan_groups
from pitboard.operators.similarity import find_similar_pairs
from pitboard.operators.skew import with_group_aggregates
from pitboard.plans.audits import build_driver_reconciliation
from pitboard.plans.championship import ENTRY_KEYS, SEASON_KEYS, Championship
from pitboard.sources.tables import store_table
from pitboard.sources.workspace import run_concurrently, pin, new_scratch_path, stage

# Maps each table that references drivers to its row count column in the per-person summary.
_ROW_COUNT_COLUMNS = {
    "race_results": "result_rows",
    "sprint_results": "sprint_rows",
    "driver_standings": "standing_rows",
}


def driver_standings_backfill(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a standing for every driver after every race since their first, backfilling unpublished ones.

    Published standings are unchanged. A missing standing is flagged as ``rebuilt`` and computed from the driver's
    last published standing of the season (at ``base_race_id``) plus their subsequent race and sprint results.
    """
    reconciliation_df = stage(
        build_driver_reconciliation(Championship.read(spark, data_dir))
    )
    races_df = pin(
        reconciliation_df.select(*SEASON_KEYS, "round", "race_id").distinct()
    )
    races_df = stage(
        scan_groups(
            races_df,
            SEASON_KEYS,
            [F.desc("round"), F.desc("race_id")],
            to_go=count_before(),
        )
    )

    driver_season_window = Window.partitionBy("driver_id", *SEASON_KEYS).orderBy(
        F.desc("to_go")
    )
    intervals_df = reconciliation_df.join(
        races_df.select("race_id", "to_go"), "race_id"
    ).withColumns(
        {
            "publications": F.count("published_points").over(driver_season_window),
            "holds_until": F.lead("to_go", default=-1).over(driver_season_window) + 1,
        }
    )
    since_published_window = Window.partitionBy(
        "driver_id", *SEASON_KEYS, "publications"
    ).orderBy(F.desc("to_go"))
    running_totals_df = intervals_df.select(
        *SEASON_KEYS,
        "driver_id",
        F.expr("sum(coalesce(published_points, scored))")
        .over(since_published_window)
        .alias("points"),
        F.expr("sum(coalesce(published_wins, double(won), 0))")
        .over(since_published_window)
        .alias("wins"),
        F.expr("max(if(published_points IS NULL, NULL, race_id))")
        .over(since_published_window)
        .alias("base_race_id"),
        F.sequence("holds_until", "to_go").alias("to_go"),
    )
    backfilled_df = (
        running_totals_df.withColumn("to_go", F.explode("to_go"))
        .join(races_df, [*SEASON_KEYS, "to_go"])
        .selectExpr(
            *SEASON_KEYS,
            "round",
            *ENTRY_KEYS,
            "points",
            "wins",
            "NOT base_race_id <=> race_id AS rebuilt",
            "base_race_id",
        )
    )
    return store_table(
        backfilled_df,
        output_dir or new_scratch_path(spark),
        "completed_driver_standings",
    )


def person_ids(drivers_df: DataFrame, max_edits: int = 2) -> DataFrame:
    """Map each ``driver_id`` to a ``person_id``: the lowest id in its connected component of likely duplicates."""
    candidates_df = drivers_df.dropna(subset=["birth_date", "driver"])
    candidates_df = pin(
        candidates_df.select(
            "driver_id", "birth_date", match_name("driver").alias("name")
        )
    )
    # Collapse exact duplicates into one node so fuzzy matching never pairs them with each other.
    candidates_df = stage(
        with_group_aggregates(
            candidates_df, ["birth_date", "name"], F.expr("min(driver_id) AS node")
        )
    )
    nodes_df = candidates_df.filter("driver_id = node").drop("driver_id")
    pairs_df = find_similar_pairs(nodes_df, ["birth_date"], "node", "name", max_edits)
    edges_df = stage(
        pairs_df.selectExpr(
            "stack(2, member_a, member_b, member_b, member_a) AS (node, neighbour)"
        )
    )
    components_df = candidates_df.join(
        connected_components(nodes_df.select("node"), edges_df), "node"
    )
    all_drivers_df = drivers_df.join(components_df, "driver_id", "left")
    return all_drivers_df.selectExpr(
        "driver_id", "coalesce(component, driver_id) AS person_id"
    )


def driver_identity_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate drivers, write their rows under one canonical id, and return a summary per person.

    The ``merged`` directory holds the ``person_ids`` mapping and the three remapped tables, which retain
    ``original_driver_id``. ``clashing_races`` counts races in which more than one of a person's ids appears,
    suggesting a false match.
    """
    championship = Championship.read(spark, data_dir)
    merged_dir = f"{output_dir or new_scratch_path(spark)}/merged"
    id_mapping_df = store_table(
        person_ids(championship.drivers), merged_dir, "person_ids"
    )

    def remap_driver_ids(table: str) -> DataFrame:
        df = (
            championship.tables[table]
            .join(id_mapping_df, "driver_id", "left")
            .withColumnRenamed("driver_id", "original_driver_id")
        )
        df = df.withColumn("driver_id", F.coalesce("person_id", "original_driver_id"))
        return store_table(
            df.select(*championship.tables[table].columns, "original_driver_id"),
            merged_dir,
            table,
        )

    remapped_tables = run_concurrently(spark, remap_driver_ids, _ROW_COUNT_COLUMNS)
    race_metrics_df = (
        remapped_tables.pop("race_results")
        .groupBy(ENTRY_KEYS)
        .agg(
            F.expr("count(*) AS result_rows"),
            F.sum(number_or_zero("points")).alias("points"),
            F.expr(
                "bigint(min(original_driver_id) < max(original_driver_id)) AS clashing_races"
            ),
        )
    )
    row_count_dfs = (
        df.selectExpr("driver_id", f"1L AS {_ROW_COUNT_COLUMNS[table]}")
        for table, df in remapped_tables.items()
    )
    metric_columns = [*_ROW_COUNT_COLUMNS.values(), "points", "clashing_races"]
    totals = union_all([race_metrics_df, *row_count_dfs]).groupBy(
        F.expr("driver_id AS person_id")
    )
    totals = totals.agg(*(F.sum(name).alias(name) for name in metric_columns))
    people_df = (
        championship.drivers.join(id_mapping_df, "driver_id")
        .groupBy("person_id")
        .agg(
            F.expr("sort_array(collect_list(driver_id)) AS driver_ids"),
            F.expr("min_by(driver, driver_id) AS driver"),
            F.expr("min_by(iso3, driver_id) FILTER (WHERE iso3 IS NOT NULL) AS iso3"),
        )
    )
    return people_df.join(totals, "person_id", "left").fillna(0, metric_columns)


def results_revision_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write an SCD Type 2 history of each result, for auditing corrections and point-in-time queries.

    The effective row is the one with the highest ``result_id`` published so far; a null ``published_at`` sorts
    first. A new version starts when the team, position or points change. ``valid_to`` is exclusive.
    """
    tracked_fields = F.struct("constructor_id", "position", "points").alias("content")
    results_df = Championship.read(spark, data_dir).typed("race_results")
    revisions_df = results_df.select(
        *ENTRY_KEYS, "published_at", "result_id", tracked_fields
    )
    revisions_df = pin(
        latest_version(revisions_df, [*ENTRY_KEYS, "published_at"], "result_id")
    )
    with_previous_df = scan_groups(
        revisions_df,
        ENTRY_KEYS,
        ["published_at"],
        former=max_before(F.struct("result_id", "content")),
    )
    versions_df = pin(
        with_previous_df.filter(
            "former IS NULL OR result_id > former.result_id AND content != former.content"
        )
    )
    versions_df = pin(
        scan_groups(versions_df, ENTRY_KEYS, ["published_at"], earlier=count_before())
    )
    history_df = scan_groups(
        versions_df,
        ENTRY_KEYS,
        [F.desc("published_at")],
        valid_to=min_before("published_at"),
    ).selectExpr(
        *ENTRY_KEYS,
        "int(earlier + 1) AS version",
        "result_id",
        "content.*",
        "published_at AS valid_from",
        "valid_to",
        "content.points - former.content.points AS points_change",
    )
    return store_table(
        history_df, output_dir or new_scratch_path(spark), "result_versions"
    )
