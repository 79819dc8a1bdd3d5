"""Apply late-arriving labels, corrections and retractions to samples."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_reports(reports: DataFrame) -> DataFrame:
    """Return each sample's latest report by ``reported_at``, then by highest ``report_id``.

    Idempotent: reapplying it to the result plus duplicate or older reports gives the same result.
    """
    latest = F.max(F.struct("reported_at", "report_id", "label")).alias("latest")
    return reports.groupBy("sample_id").agg(latest).select("sample_id", "latest.*")


def relabel(samples: DataFrame, current_reports: DataFrame) -> DataFrame:
    """Deduplicate samples, apply :func:`latest_reports` labels and flag matches as ``reported``.

    A reported null clears the label. Duplicates are combined map-side and the join reuses that
    shuffle, so heavily duplicated samples or reports do not cause skew.
    """
    reports = current_reports.select("sample_id", F.struct("label").alias("_report"))
    has_report = F.col("_report").isNotNull()
    label = F.when(has_report, F.col("_report.label")).otherwise(F.col("label"))
    return (
        samples.dropDuplicates(["sample_id"])
        .join(reports, "sample_id", "left")
        .withColumns({"reported": has_report, "label": label})
        .drop("_report")
    )
