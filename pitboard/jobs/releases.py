"""Jobs that diff two dashboard releases to show what republishing changes."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitboard.config import DEFAULT_SCOPE, Scope
from pitboard.jobs.dashboards import publish_dashboard
from pitboard.jobs.incremental import DEFAULT_CUTOFF
from pitboard.plans.championship import Championship
from pitboard.plans.document import flatten_document
from pitboard.sources.files import literal_path
from pitboard.sources.tables import store_table
from pitboard.sources.workspace import run_concurrently, new_scratch_path


def compare_documents(
    spark: SparkSession, old_path: str, new_path: str, tolerance: float = 1e-6
) -> DataFrame:
    """Return one row per leaf value ``added``, ``removed`` or ``changed`` between two published documents.

    Leaves are joined on their JSON Pointer, so array elements match by index and key order is ignored.
    Strings must match exactly by code point, and numbers within ``tolerance``. Neither file is fully loaded
    into memory.
    """
    paths = {"old": old_path, "new": new_path}

    def read_leaves(side: str) -> DataFrame:
        leaves_df = flatten_document(spark.read.text(literal_path(paths[side])))
        return leaves_df.toDF("path", f"{side}_kind", f"{side}_text", f"{side}_number")

    old_df, new_df = run_concurrently(spark, read_leaves, paths).values()
    change_type = F.expr(f"""CASE
        WHEN old_kind IS NULL THEN 'added'
        WHEN new_kind IS NULL THEN 'removed'
        WHEN old_kind != new_kind OR old_text != new_text OR abs(old_number - new_number) > {tolerance}D THEN 'changed'
    END AS change""")
    joined_df = old_df.join(new_df, "path", "full")
    return joined_df.select("path", change_type, *joined_df.columns[1:]).filter(
        "change IS NOT NULL"
    )


def dashboard_release_diff(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    scope: Scope = DEFAULT_SCOPE,
    cutoff: datetime = DEFAULT_CUTOFF,
) -> DataFrame:
    """Write every chart value changed by new, late-arriving or corrected rows since the release at ``cutoff``.

    Both releases are written in full, as ``releases/old.json`` and ``releases/new.json``, and the files are diffed.
    """
    output_dir = output_dir or new_scratch_path(spark)
    championship = Championship.read(spark, data_dir, scope)
    old_path = f"{output_dir}/releases/old.json"
    new_path = f"{output_dir}/releases/new.json"
    releases = {old_path: championship.published_before(cutoff), new_path: championship}
    run_concurrently(
        spark, lambda path: publish_dashboard(releases[path], path), releases
    )
    return store_table(
        compare_documents(spark, old_path, new_path), output_dir, "release_changes"
    )
