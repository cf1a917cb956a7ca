"""Scheduled job that loads the warehouse, writes the ten standard reports and computes their control totals."""

from collections.abc import Callable, Iterable
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, count, lit

from tillhouse.model.star import Star, read_star, with_folded_names
from tillhouse.plans.load import load_from_staging
from tillhouse.reports import standard
from tillhouse.session import run_concurrently
from tillhouse.sources.landing import Staging
from tillhouse.sources.warehouse import Snapshot, Warehouse

DATABASE = "tillhouse"
QUARTERLY_VIEW_SQL = """
CREATE VIEW {database}.{view} AS
SELECT store_name, date_format(first_day, 'yyyy') AS year, quarter(first_day) AS quarter,
       CAST(sum(revenue) AS DECIMAL(20, 2)) AS total_sales
FROM (SELECT store_id, trunc(order_date, 'quarter') AS first_day, sum(total_sale) AS revenue
      FROM {database}.sales GROUP BY ALL)
JOIN {database}.stores USING (store_id)
GROUP BY ALL
ORDER BY store_name, year, quarter
"""


class Report(NamedTuple):
    """A standard report definition: its output table, its query and the measure column summed for its control total."""

    table: str
    query: Callable[[Star], DataFrame]
    measure: str


def standard_reports(year: int = standard.REPORT_YEAR) -> dict[str, Report]:
    """Return the ten standard reports keyed by report ID. `year` applies to the quarterly growth report."""
    return {
        "q01": Report("report_top_products", standard.top_products, "revenue"),
        "q02": Report(
            "report_quarterly_growth",
            partial(standard.quarterly_growth, year=year),
            "total_revenue",
        ),
        "q03": Report(
            "report_supplier_contribution",
            standard.supplier_contribution,
            "total_contribution",
        ),
        "q04": Report("report_seasonal_sales", standard.seasonal_sales, "total_sales"),
        "q05": Report(
            "report_monthly_volatility", standard.monthly_volatility, "volatility"
        ),
        "q06": Report(
            "report_product_affinity", standard.product_affinity, "frequency"
        ),
        "q07": Report("report_yearly_rollup", standard.yearly_rollup, "total_revenue"),
        "q08": Report(
            "report_half_year_sales", standard.half_year_sales, "total_revenue"
        ),
        "q09": Report("report_revenue_spikes", standard.revenue_spikes, "total_sale"),
        "q10": Report(
            "report_store_quarterly_sales",
            standard.store_quarterly_sales,
            "total_sales",
        ),
    }


def load_and_publish(
    warehouse: Warehouse,
    staging: Staging,
    year: int = standard.REPORT_YEAR,
    database: str = DATABASE,
) -> DataFrame:
    """Load the warehouse from `staging`, publish the reports and return their control totals."""
    load_from_staging(warehouse, staging)
    return publish_reports(warehouse, year, database)


def publish_reports(
    warehouse: Warehouse,
    year: int = standard.REPORT_YEAR,
    database: str = DATABASE,
    fold_names: bool = False,
) -> DataFrame:
    """Overwrite all ten reports, register the warehouse tables and quarterly view, and return the control totals."""
    write_reports(warehouse, standard_reports(year).values(), fold_names)
    register_with_view(warehouse, database)
    return control_totals(warehouse.snapshot())


def write_reports(
    warehouse: Warehouse, reports: Iterable[Report], fold_names: bool = False
) -> None:
    """Overwrite the given reports' tables in one commit. With `fold_names`, name matching ignores case and accents."""
    with warehouse.change() as change:
        star = with_folded_names(read_star(change)) if fold_names else read_star(change)

        def write_report(report: Report) -> None:
            change.replace(report.table, report.query(star))

        run_concurrently(
            change.spark, *(partial(write_report, report) for report in reports)
        )


def register_with_view(warehouse: Warehouse, database: str = DATABASE) -> None:
    """Register the tables in the catalog under `database`, with a view of quarterly sales per store."""
    warehouse.share(database)
    if {"sales", "stores"} <= warehouse.snapshot().tables.keys():
        warehouse.spark.sql(
            QUARTERLY_VIEW_SQL.format(
                database=f"`{database}`", view=standard.QUARTERLY_VIEW
            )
        )


def report_periods() -> dict[str, Column]:
    """Map the ID of each report grouped by name and period to its period as a string column."""
    return {
        "q04": col("season"),
        "q05": col("month"),
        "q07": col("year").cast("string"),
        "q08": col("half_year"),
        "q09": col("sale_date").cast("string"),
        "q10": concat_ws("-Q", "year", "quarter"),
    }


def period_figures(snapshot: Snapshot) -> DataFrame:
    """Union the report tables listed in `report_periods` into a common schema, filling missing columns with nulls."""
    report_dfs = (
        snapshot.read(report.table).withColumns(
            {
                "report": lit(report_id),
                "period": period,
                "measure": col(report.measure).cast("decimal(38,4)"),
            }
        )
        for report_id, period in report_periods().items()
        for report in [standard_reports()[report_id]]
    )
    combined = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), report_dfs
    )
    return combined.select(
        "report",
        "period",
        *standard.NAME_HIERARCHY,
        "measure",
        "total_quantity",
        "avg_sale",
        "spike_status",
    )


def control_totals(snapshot: Snapshot) -> DataFrame:
    """Return each report's row count and the exact sum of its measure, including subtotal rows."""
    totals = [
        snapshot.read(report.table).agg(
            lit(report_id).alias("report"),
            count(lit(1)).alias("row_count"),
            coalesce(F.sum(col(report.measure).cast("decimal(38,4)")), lit(0)).alias(
                "measure_total"
            ),
        )
        for report_id, report in standard_reports().items()
    ]
    return reduce(DataFrame.union, totals)
