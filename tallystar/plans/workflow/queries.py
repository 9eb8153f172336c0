"""Entry point that runs the end-to-end pipeline on a data directory's ``export_lines`` table."""

from pyspark.sql import DataFrame, SparkSession

from tallystar.operators.frames import union_with_label
from tallystar.plans.workflow.run import run_pipeline
from tallystar.sources.csv_files import EXPORT_LINES
from tallystar.sources.store import Store
from tallystar.sources.tables import read_with_declared_schema


def run_csv_to_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline and return the category margins published for the raw table and the star schema."""
    target = Store.scratch(spark, "warehouse")
    run_pipeline(read_with_declared_schema(spark, data_dir, EXPORT_LINES), target)
    margins = {
        source: target.child(f"{source}_answers").read("category_margin")
        for source in ("flat", "star")
    }
    return union_with_label(margins, "source")
