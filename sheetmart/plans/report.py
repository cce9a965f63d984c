"""End-to-end pipeline from workbooks to the star schema, price model, metrics and chart data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetmart.models.forest import Forest, fit_trees
from sheetmart.operators.columns import stacked
from sheetmart.operators.splits import train_test_split
from sheetmart.plans.charts import build_chart_tables
from sheetmart.plans.ingest import checked_sheets, land_sources, landed_master
from sheetmart.plans.pricing import (
    MODEL_TABLE,
    get_holdout_rows,
    compute_model_metrics,
    get_training_rows,
    with_predictions,
)
from sheetmart.plans.star import build_previews, write_star
from sheetmart.schema import DURATION, PRICE, SOURCE_ORDER_COLUMNS
from sheetmart.sources.warehouse import Transaction, Warehouse


def build_report(warehouse: Warehouse, workbooks: DataFrame) -> None:
    """Run the stages that have not yet completed for this exact set of workbooks.

    Each stage reads only the stored output of earlier stages, so an interrupted run can resume. A
    file is decoded only if its `stamp` is new. If that column is absent, it is derived from the
    file's metadata and content hash.
    """
    if "stamp" not in workbooks.columns:
        digest = F.concat_ws(
            "\n", "workbook_id", "path", "kind", F.sha2("content", 256)
        )
        workbooks = workbooks.withColumn("stamp", digest)
    stages = {
        "ingest": lambda draft: _run_ingest_stage(draft, workbooks),
        "star": _run_star_stage,
        "model": _run_model_stage,
        "charts": _run_charts_stage,
    }
    fingerprint = _compute_fingerprint(workbooks)
    for name, run_stage in stages.items():
        if warehouse.progress.get(f"report_{name}") != fingerprint:
            with warehouse.transaction() as draft:
                run_stage(draft)
                draft.progress[f"report_{name}"] = fingerprint


def summarize_report(warehouse: Warehouse) -> DataFrame:
    """Return one row of summary metrics from the stored tables."""
    row_count = F.count("*")
    price_range = (F.min(PRICE).alias("price_min"), F.max(PRICE).alias("price_max"))
    metric_dfs = [
        warehouse.read("fact").agg(row_count.alias("fact_rows"), *price_range),
        warehouse.read("dim_user").agg(row_count.alias("users")),
        warehouse.read("dim_product").agg(row_count.alias("products")),
        warehouse.read("users_by_age_group").agg(row_count.alias("age_groups")),
        warehouse.read("model_scores"),
    ]
    metric_names = [
        "fact_rows",
        "users",
        "products",
        "price_min",
        "price_max",
        "age_groups",
    ]
    metric_names += ["holdout_rows", "mse", "r2"]
    return stacked(metric_dfs).agg(*[F.max(name).alias(name) for name in metric_names])


def _compute_fingerprint(workbooks: DataFrame) -> str:
    digest = F.bit_xor(F.xxhash64("workbook_id", "stamp"))
    return "{} files, digest {}".format(*workbooks.agg(F.count("*"), digest).first())


def _run_ingest_stage(draft: Transaction, workbooks: DataFrame) -> None:
    reused_sheets = []
    if "report_ingest" in draft.progress:
        stored_sheets = draft.read("sheets").drop("workbook_id")
        reused_sheets.append(
            stored_sheets.join(workbooks.select("stamp", "workbook_id"), "stamp")
        )
        workbooks = workbooks.join(
            stored_sheets.filter("block_no = 0"), "stamp", "left_anti"
        )
    draft.replace("sheets", stacked([checked_sheets(workbooks), *reused_sheets]))
    land_sources(draft, draft.read("sheets"))


def _run_star_stage(draft: Transaction) -> None:
    draft.replace("previews", build_previews(write_star(draft, landed_master(draft))))


def _run_model_stage(draft: Transaction) -> None:
    facts = draft.read("fact").select(*SOURCE_ORDER_COLUMNS, DURATION, PRICE)
    split_df = train_test_split(facts, SOURCE_ORDER_COLUMNS)
    draft.replace(MODEL_TABLE, fit_trees(get_training_rows(split_df)))
    forest = Forest(draft.read(MODEL_TABLE))
    draft.replace(
        "holdout_predictions", with_predictions(get_holdout_rows(split_df), forest)
    )
    draft.replace(
        "model_scores",
        compute_model_metrics(split_df, draft.read("holdout_predictions")),
    )


def _run_charts_stage(draft: Transaction) -> None:
    sources = map(draft.read, ("fact", "dim_user", "holdout_predictions"))
    for name, chart_df in build_chart_tables(*sources).items():
        draft.replace(name, chart_df)
