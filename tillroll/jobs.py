"""One entry point per report: ``job(spark, tables_dir) -> DataFrame``.

Each job reads the landed tables of `tables_dir` (see ``tillroll.sources``),
applies the typed, cleaned view it needs and returns the report as a lazy
DataFrame. Jobs that write (staging, reports, streams) keep their outputs
under the session's checkpoint folder (``spark.checkpoint.dir``), which on a
cluster is shared storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.config import work_dir
from tillroll.operators import conform as _conform
from tillroll.operators import deliveries as _deliveries
from tillroll.operators import rollups as _rollups
from tillroll.plans import approx as _approx
from tillroll.plans import calendar as _calendar
from tillroll.plans import customer_history as _customer_history
from tillroll.plans import customers as _customers
from tillroll.plans import headline as _headline
from tillroll.plans import modelling as _modelling
from tillroll.plans import price_volume as _price_volume
from tillroll.plans import products as _products
from tillroll.plans import quality as _quality
from tillroll.plans import etl as _etl
from tillroll.plans import history as _history
from tillroll.plans import recommendations as _recommendations
from tillroll.plans import reconciliation as _reconciliation
from tillroll.plans import returns as _returns
from tillroll.plans import revisions as _revisions
from tillroll.plans import shareable as _shareable
from tillroll.plans import similarity as _similarity
from tillroll.sinks import reports as _reports
from tillroll.sources import archives as _archives
from tillroll.sources import export_csv as _export_csv
from tillroll.streaming import corrected_figures as _corrected_figures
from tillroll.streaming import sales_streams as _streams
from tillroll.sources.landed import (
    read_export_files,
    read_invoice_lines,
    read_retail_archives,
    store_table,
    table_path,
)


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_invoice_lines(spark, tables_dir)


def _sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _conform.sales_from_raw(_raw(spark, tables_dir))


# Typing and cleaning


def conform_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed lines typed: quantity, unit_price and invoice_ts parsed, every row kept."""
    return _conform.conform_lines(_raw(spark, tables_dir))


def clean_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid sale lines with line_amount and invoice_month."""
    return _sales(spark, tables_dir)


def cleaning_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw, kept and dropped line counts."""
    return _conform.cleaning_audit(_raw(spark, tables_dir))


def quarantine_invalid_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines cleaning drops, as landed, with the first failing rule.

    The rejected lines are written to a quarantine table under the checkpoint
    folder and returned as read back from it.
    """
    target = work_dir(spark, "quarantine", table_path(tables_dir, "invoice_lines"))
    _conform.quarantine_invalid_lines(_raw(spark, tables_dir)).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


# Headline reports


def invoice_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct invoices among sales."""
    return _headline.invoice_count(_sales(spark, tables_dir))


def customer_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct customers among sales."""
    return _headline.customer_count(_sales(spark, tables_dir))


def total_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gross revenue of sales."""
    return _headline.total_revenue(_sales(spark, tables_dir))


def top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten best-selling products by units."""
    return _headline.top_products(_sales(spark, tables_dir))


def top_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten biggest spenders with invoice counts."""
    return _headline.top_customers(_sales(spark, tables_dir))


def top_export_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five countries outside the United Kingdom with most revenue."""
    return _headline.top_export_countries(_sales(spark, tables_dir))


def average_invoice_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean invoice total."""
    return _headline.average_invoice_value(_sales(spark, tables_dir))


def basket_size_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Smallest, largest and mean coded lines per invoice."""
    return _headline.basket_size_stats(_sales(spark, tables_dir))


def revenue_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue and invoices per month of year, highest first."""
    return _headline.revenue_by_month(_sales(spark, tables_dir))


def credit_note_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of landed invoice numbers that are credit notes."""
    return _headline.credit_note_rate(_raw(spark, tables_dir))


def raw_invoice_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct landed invoice numbers with their credit-note flag."""
    return _headline.raw_invoice_flags(_raw(spark, tables_dir))


def top_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten largest sale lines by amount."""
    return _headline.top_lines(_sales(spark, tables_dir))


def invoices_with_customer_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every invoice with its customer's lifetime spend and invoice count."""
    return _headline.invoices_with_customer_profile(_sales(spark, tables_dir))


def top_customers_per_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top three customers by revenue per country, ties kept."""
    return _headline.top_customers_per_country(_sales(spark, tables_dir))


def kpi_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row of headline figures."""
    return _headline.kpi_summary(_raw(spark, tables_dir))


# Rollups


def invoice_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-invoice rollup of sales."""
    return _rollups.invoice_totals(_sales(spark, tables_dir))


def customer_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-customer rollup of sales."""
    return _rollups.customer_totals(_sales(spark, tables_dir))


def sales_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales by invoice, customer, country and month."""
    return _rollups.sales_rollup(_sales(spark, tables_dir))


# Data quality and deliveries


def invalid_value_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing and unparseable values of quantity, unit_price and invoice_date."""
    return _quality.invalid_value_report(_raw(spark, tables_dir))


def duplicate_lines_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed lines repeated identically in all columns."""
    return _quality.duplicate_lines_report(_raw(spark, tables_dir))


def description_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stock codes with several descriptions."""
    return _quality.description_variants(_raw(spark, tables_dir))


def country_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Country names differing only in case or outer spaces."""
    return _quality.country_name_variants(_raw(spark, tables_dir))


def customer_id_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer accounts written in several forms."""
    return _quality.customer_id_variants(_raw(spark, tables_dir))


def anonymous_sales_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Volume of otherwise valid sales without a customer."""
    return _quality.anonymous_sales_summary(conform_lines(spark, tables_dir))


def file_delivery_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deliveries per source file with first and latest line counts."""
    return _deliveries.file_delivery_audit(_raw(spark, tables_dir))


def upsert_file_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed lines merged so each delivery file keeps only its latest delivery.

    The merged table persists under the checkpoint folder; merging the same
    deliveries again leaves it unchanged.
    """
    target = work_dir(spark, "landed_lines", table_path(tables_dir, "invoice_lines")) + "/table"
    return _deliveries.merge_deliveries(spark, _raw(spark, tables_dir), target)


def revenue_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per sales month as known at the end of every month, with the change since."""
    return _revisions.revenue_revisions(_raw(spark, tables_dir))


def redelivery_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines that a repeated delivery of a file added or withdrew."""
    return _revisions.redelivery_changes(_raw(spark, tables_dir))


# Returns


def product_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units sold and returned per product with the return rate."""
    return _products.product_returns(conform_lines(spark, tables_dir))


def net_revenue_by_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gross sales, returns and net revenue per customer."""
    return _products.net_revenue_by_customer(conform_lines(spark, tables_dir))


def returns_without_sale(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer and product pairs returned but never sold to that customer."""
    return _products.returns_without_sale(conform_lines(spark, tables_dir))


def returns_matched_to_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases per customer and product with the units returned from them, latest purchases first.

    The matching is stored under the checkpoint folder, where it also lists the
    returned units that no purchase covers (``returns.uncovered_returns``).
    """
    target = work_dir(spark, "matched_returns", table_path(tables_dir, "invoice_lines"))
    return _returns.purchases(store_table(_returns.match_returns(conform_lines(spark, tables_dir)), target))


# Calendar


def revenue_by_year_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue, invoices, customers and lines per calendar month."""
    return _calendar.revenue_by_year_month(_sales(spark, tables_dir))


def daily_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue, invoices, customers and lines per day."""
    return _calendar.daily_sales(_sales(spark, tables_dir))


def revenue_by_country_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue and invoices per country and calendar month."""
    return _calendar.revenue_by_country_month(_sales(spark, tables_dir))


def revenue_rollup_country_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per country and year with subtotals and a grand total."""
    return _calendar.revenue_rollup_country_year(_sales(spark, tables_dir))


def country_month_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Country by month-of-year revenue grid."""
    return _calendar.country_month_pivot(_sales(spark, tables_dir))


def running_revenue_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily revenue with cumulative revenue to date."""
    return _calendar.running_revenue_by_day(_sales(spark, tables_dir))


def month_over_month_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly revenue against the previous calendar month."""
    return _calendar.month_over_month_growth(_sales(spark, tables_dir))


def moving_avg_daily_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seven-day trailing revenue and daily average."""
    return _calendar.moving_avg_daily_revenue(_sales(spark, tables_dir))


def hourly_weekday_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue, invoices and lines by weekday and hour."""
    return _calendar.hourly_weekday_profile(_sales(spark, tables_dir))


def revenue_share_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue and share of total per country."""
    return _calendar.revenue_share_by_country(_sales(spark, tables_dir))


# Customers


def customers_multi_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers buying under more than one country."""
    return _customers.customers_multi_country(_sales(spark, tables_dir))


def customer_rfm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recency, frequency and monetary value per customer."""
    return _customers.customer_rfm(_sales(spark, tables_dir))


def rfm_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """RFM quintile scores and segment per customer."""
    return _customers.rfm_scores(_sales(spark, tables_dir))


def cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Retention of first-purchase-month cohorts."""
    return _customers.cohort_retention(_sales(spark, tables_dir))


def repeat_purchase_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of customers with more than one invoice."""
    return _customers.repeat_purchase_rate(_sales(spark, tables_dir))


def interpurchase_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time between a customer's purchases."""
    return _customers.interpurchase_gap(_sales(spark, tables_dir))


def new_vs_returning_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New and returning active customers per month."""
    return _customers.new_vs_returning_by_month(_sales(spark, tables_dir))


def revenue_pareto(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cumulative revenue share of customers ranked by spend."""
    return _customers.revenue_pareto(_sales(spark, tables_dir))


# Products


def basket_size_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoices per number of lines."""
    return _products.basket_size_distribution(_sales(spark, tables_dir))


def invoice_value_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact median and upper percentiles of invoice value."""
    return _products.invoice_value_percentiles(_sales(spark, tables_dir))


def price_points_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct, lowest and highest unit prices per product."""
    return _products.price_points_by_product(_sales(spark, tables_dir))


def top_products_by_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten products with most revenue."""
    return _products.top_products_by_revenue(_sales(spark, tables_dir))


def top_products_per_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best-selling products by units per country, ties kept."""
    return _products.top_products_per_country(_sales(spark, tables_dir))


def product_monthly_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units, revenue and invoices per product and month."""
    return _products.product_monthly_units(_sales(spark, tables_dir))


def non_product_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue from service lines."""
    return _products.non_product_revenue(_sales(spark, tables_dir))


def product_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 product pairs most often on the same invoice."""
    return _products.product_pairs(_sales(spark, tables_dir))


def product_association_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Single-product association rules with support, confidence and lift."""
    return _products.product_association_rules(_sales(spark, tables_dir))


def similar_products_jaccard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each product, the five bought by the most similar set of customers."""
    return _similarity.similar_products(_sales(spark, tables_dir))


def revenue_bridge_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each product's revenue change between the last two calendar years, by units and by price."""
    return _price_volume.revenue_bridge_by_product(_sales(spark, tables_dir))


def shareable_sales_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales figures for outside analysts, each covering at least five customers."""
    return _shareable.shareable_sales(_sales(spark, tables_dir))


# Models


def customer_feature_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What was known of each customer at every month's end, and their spend in the 90 days after."""
    return _customer_history.customer_feature_history(_raw(spark, tables_dir))


def monthly_revenue_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per country for the next three months from a fitted trend."""
    return _modelling.monthly_revenue_forecast(_sales(spark, tables_dir))


def churn_risk_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer's risk of not buying in the next 90 days."""
    return _modelling.churn_risk_model(_sales(spark, tables_dir))


def customer_lifetime_value_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer's expected spend over the next 90 days from a fitted purchase model."""
    return _modelling.lifetime_value_model(_sales(spark, tables_dir))


def customer_segments_kmeans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Behavioural customer segments from k-means on recency, frequency and spend."""
    return _modelling.customer_segments_kmeans(_sales(spark, tables_dir))


def product_recommendations_als(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten products for each member of the club shop, learnt from what members bought.

    Members return and keep to the kinds of products they like, which is what
    the factors learn; one-off invoices of the main shop would only add noise.
    """
    sales = _conform.sales_from_raw(read_invoice_lines(spark, tables_dir, "club_lines"))
    return _recommendations.recommend_products(_recommendations.purchase_counts(sales))


# Approximate


def approx_customers_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct customers per country."""
    return _approx.approx_customers_by_country(_sales(spark, tables_dir))


def approx_distinct_products_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct products per calendar month."""
    return _approx.approx_distinct_products_by_month(_sales(spark, tables_dir))


def approx_invoice_value_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and upper quantiles of invoice value."""
    return _approx.approx_invoice_value_quantiles(_sales(spark, tables_dir))


def approx_frequent_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products on at least half a percent of sale lines."""
    return _approx.approx_frequent_products(_sales(spark, tables_dir))


# Ingest, staging and reports


def read_export_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoice lines parsed from the CSV export files.

    Files are parsed once, into a stored table under the checkpoint folder that
    also names the files missing a column (``export_csv.export_rejects``).
    """
    target = work_dir(spark, "export_files", table_path(tables_dir, "export_files"))
    return _export_csv.export_lines(_export_csv.store_export_files(spark, read_export_files(spark, tables_dir), target))


def archive_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every member of every zipped delivery, marking the workbook the load uses."""
    return _archives.archive_manifest(spark, read_retail_archives(spark, tables_dir))


def archive_workbook_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoice lines as text from the first workbook of every archive.

    Archives are read once, into a stored table under the checkpoint folder that
    also names those without a workbook (``archives.archive_rejects``).
    """
    target = work_dir(spark, "archives", table_path(tables_dir, "retail_archives"))
    return _archives.workbook_rows(_archives.store_archives(spark, read_retail_archives(spark, tables_dir), target))


def consolidated_sales_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales from landed and club lines, CSV exports and workbooks, each account under one number.

    Stored under the checkpoint folder, next to the counts of lines read, kept
    and dropped per source and the files that were refused.
    """
    root = work_dir(spark, "sales_history", tables_dir)
    return _history.consolidate(
        spark, _raw(spark, tables_dir), read_invoice_lines(spark, tables_dir, "club_lines"), read_export_files(spark, tables_dir),
        read_retail_archives(spark, tables_dir), root,
    ).lines


def stage_invoice_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed lines staged once as Parquet and read back; reused when committed."""
    target = work_dir(spark, "staged_lines", table_path(tables_dir, "invoice_lines"))
    return _reports.stage_table(spark, _raw(spark, tables_dir), target)


def write_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed lines written as a single-file CSV report and read back as text."""
    typed = conform_lines(spark, tables_dir)
    root = work_dir(spark, "reports", table_path(tables_dir, "invoice_lines"))
    path = _reports.write_report(typed, root, "conform_lines")
    return _reports.read_report(spark, path, typed.columns)


def write_all_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The thirteen business reports written from one typing pass; rows per report."""
    root = work_dir(spark, "business_reports", table_path(tables_dir, "invoice_lines"))
    return _etl.write_all_reports(spark, _raw(spark, tables_dir), root)


def report_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The thirteen reports written, then checked against each other as read back."""
    root = work_dir(spark, "reconciled_reports", table_path(tables_dir, "invoice_lines"))
    _etl.write_all_reports(spark, _raw(spark, tables_dir), root)
    return _reconciliation.reconcile_reports(spark, root)


def retail_etl_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zipped workbooks to the thirteen reports, resuming committed stages."""
    archives_table = table_path(tables_dir, "retail_archives")
    work = work_dir(spark, "retail_etl", archives_table)
    return _etl.retail_etl_run(spark, read_retail_archives(spark, tables_dir), work)


# Streaming


def _stream_dirs(spark: SparkSession, job: str, source: str) -> tuple[str, str]:
    base = work_dir(spark, job, source)
    return f"{base}/out", f"{base}/checkpoint"


def stream_append_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed lines typed, cleaned and appended exactly once to the sales table."""
    source = table_path(tables_dir, "invoice_lines")
    sink, checkpoint = _stream_dirs(spark, "stream_append_lines", source)
    return _streams.stream_append_lines(spark, source, sink, checkpoint)


def stream_hourly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming revenue per invoice-time hour with two days' lateness."""
    source = table_path(tables_dir, "invoice_lines")
    log, checkpoint = _stream_dirs(spark, "stream_hourly_revenue", source)
    return _streams.stream_hourly_revenue(spark, source, log, checkpoint)


def stream_daily_country_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming revenue per country and invoice-time day with two days' lateness."""
    source = table_path(tables_dir, "invoice_lines")
    log, checkpoint = _stream_dirs(spark, "stream_daily_country_revenue", source)
    return _streams.stream_daily_country_revenue(spark, source, log, checkpoint)


def stream_sliding_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming 24-hour revenue refreshed every six hours."""
    source = table_path(tables_dir, "invoice_lines")
    log, checkpoint = _stream_dirs(spark, "stream_sliding_revenue", source)
    return _streams.stream_sliding_revenue(spark, source, log, checkpoint)


def stream_customer_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming shopping sessions per customer."""
    source = table_path(tables_dir, "invoice_lines")
    log, checkpoint = _stream_dirs(spark, "stream_customer_sessions", source)
    return _streams.stream_customer_sessions(spark, source, log, checkpoint)


def stream_dedup_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming removal of repeated landed lines, first arrival kept."""
    source = table_path(tables_dir, "invoice_lines")
    log, checkpoint = _stream_dirs(spark, "stream_dedup_lines", source)
    return _streams.stream_dedup_lines(spark, source, log, checkpoint)


def stream_late_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines landing more than two days after their invoice time."""
    source = table_path(tables_dir, "invoice_lines")
    sink, checkpoint = _stream_dirs(spark, "stream_late_lines", source)
    return _streams.stream_late_lines(spark, source, sink, checkpoint)


def stream_corrected_sales_figures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Figures per month, country, customer and product, less what corrected deliveries replaced."""
    source = table_path(tables_dir, "invoice_lines")
    root, checkpoint = _stream_dirs(spark, "stream_corrected_sales_figures", source)
    return _corrected_figures.stream_corrected_figures(spark, source, root, checkpoint)


def stream_ingest_export_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export files parsed once each as they arrive and appended to the staged table."""
    source = table_path(tables_dir, "export_files")
    base = work_dir(spark, "stream_ingest_export_files", source)
    return _streams.stream_ingest_export_files(
        spark, source, f"{base}/lines", f"{base}/quarantine", f"{base}/checkpoint"
    )
