"""Care statistics: hospital stays by region, sex and age band for a diagnosis block."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources import sinks

WINDOW_START = _dt.date(2014, 1, 1)
WINDOW_END = _dt.date(2016, 12, 31)
REFERENCE_DATE = _dt.date(2015, 1, 1)
EXCLUDED_REGIONS = [-1, 0]  # abroad, unknown
SEX_LABELS = {1: "M", 2: "F"}
BANDS = range(1, 7)  # 15-year bands: 00, 15, ..., 75


def report_columns() -> list[str]:
    """The twelve report columns, M00diag .. M75diag then F00diag .. F75diag."""
    return [f"{SEX_LABELS[s]}{(b - 1) * 15:02d}diag" for s in (1, 2) for b in BANDS]


def block_codes(blocks: DataFrame, block_id: int) -> DataFrame:
    """The diagnosis codes of one block, one row each (a null list gives none)."""
    return blocks.filter(F.col("block_id") == block_id).select(F.explode("diagnosis_ids").alias("pri_diag_id")).distinct()


def age_band(ag_id, exit_date, reference=REFERENCE_DATE, clamp_low: bool = False):
    """15-year band of a stay: least(6, ceil((5 * ag_id + d / 365.25) / 15)),
    d the days from exit_date to the reference date."""
    d = F.datediff(F.lit(reference), F.col(exit_date) if isinstance(exit_date, str) else exit_date)
    a = F.col(ag_id) if isinstance(ag_id, str) else ag_id
    band = F.least(F.lit(6), F.ceil((F.lit(5) * a + d / F.lit(365.25)) / F.lit(15)).cast("int"))
    return F.greatest(band, F.lit(1)) if clamp_low else band


def cohort_stays(stays: DataFrame, blocks: DataFrame, block_id: int, reference=REFERENCE_DATE) -> DataFrame:
    """Stays with a code of the block in the exit-date window, with their band.

    Codes are matched with a semi-join, so a code listed twice never doubles a
    stay.
    """
    codes = block_codes(blocks, block_id)
    s = stays.filter(F.col("exit_date").between(F.lit(WINDOW_START), F.lit(WINDOW_END)))
    s = s.filter(
        F.col("region_q_id").isNotNull() & F.col("sex_id").isNotNull() & F.col("ag_id").isNotNull()
    ).join(codes, "pri_diag_id", "left_semi")
    return s.withColumn("band", age_band("ag_id", "exit_date", reference))


def cohort_counts(stays: DataFrame, blocks: DataFrame, block_id: int = 32, reference=REFERENCE_DATE) -> DataFrame:
    """Stays per (region, band, sex) with the flag of the report's region filter."""
    c = cohort_stays(stays, blocks, block_id, reference)
    return c.groupBy("region_q_id", "band", "sex_id").agg(F.count(F.lit(1)).alias("n_stays")).withColumn(
        "in_report", ~F.col("region_q_id").isin(EXCLUDED_REGIONS)
    )


def cohort_crosstab(
    stays: DataFrame, regions: DataFrame, blocks: DataFrame, block_id: int = 32, reference=REFERENCE_DATE
) -> DataFrame:
    """One row per care region, stays counted in twelve sex-by-band columns.

    Regions -1 and 0 are excluded; cells without stays are null. The pivot
    values are listed, so Spark needs no extra pass to find them.
    """
    c = cohort_stays(stays, blocks, block_id, reference).filter(~F.col("region_q_id").isin(EXCLUDED_REGIONS))
    c = c.filter(F.col("sex_id").isin(list(SEX_LABELS)) & F.col("band").between(1, 6))
    label = F.concat(
        F.when(F.col("sex_id") == 1, "M").otherwise("F"), F.lpad(((F.col("band") - 1) * 15).cast("string"), 2, "0"), F.lit("diag")
    )
    cols = report_columns()
    counts = c.withColumn("label", label).groupBy("region_q_id").pivot("label", cols).count()
    out = regions.select("region_id", F.col("descr").alias("Versorgungsregion")).join(
        counts.withColumnRenamed("region_q_id", "region_id"), "region_id", "left"
    )
    return out.select("region_id", "Versorgungsregion", *[F.col(c).cast("long").alias(c) for c in cols])


def block_label(description) -> F.Column:
    """Title-cased description with spaces removed, e.g. 'DiabetesInPregnancy'.

    A letter is upper-cased when the character before it is not a letter (or
    it is first) and lower-cased otherwise.
    """
    d = F.col(description) if isinstance(description, str) else description
    chars = F.split(d, "")
    titled = F.array_join(
        F.transform(
            chars,
            lambda ch, i: F.when((i == 0) | ~chars[i - 1].rlike(r"^\p{L}$"), F.upper(ch)).otherwise(F.lower(ch)),
        ),
        "",
    )
    return F.regexp_replace(titled, " ", "")


def block_labels(blocks: DataFrame) -> DataFrame:
    return blocks.select("block_id", block_label("description").alias("label"))


def write_crosstab(report: DataFrame, blocks: DataFrame, block_id: int, out_dir: str) -> str:
    """Writes the report as CSV with header into ``<out_dir>/<label>.csv``."""
    label = block_labels(blocks).filter(F.col("block_id") == block_id).first()
    name = (label["label"] if label else f"block{block_id}") + ".csv"
    path = f"{out_dir.rstrip('/')}/{name}"
    sinks.write_csv(report.orderBy("region_id"), path)
    return path


def entity_profile(stays: DataFrame) -> DataFrame:
    """Per patient: stays in the window and mean sex and region codes."""
    s = stays.filter(F.col("exit_date").between(F.lit(WINDOW_START), F.lit(WINDOW_END)))
    return s.groupBy("patient_no").agg(
        F.count(F.lit(1)).alias("n_stays"),
        F.avg("sex_id").alias("mean_sex_id"),
        F.avg("region_q_id").alias("mean_region_q_id"),
    )


def lookup_code_block(blocks: DataFrame, text: str = "Diabetes") -> DataFrame:
    """Blocks whose description contains ``text`` (case-sensitive), one row per code."""
    return blocks.filter(F.col("description").contains(text)).select(
        "block_id", "description", F.explode("diagnosis_ids").alias("diagnosis_id")
    )


def age_group_bounds(stays: DataFrame) -> DataFrame:
    """Per age group code: lower and upper age in years and the stays with it."""
    a = F.col("ag_id")
    return (
        stays.filter(a.isNotNull())
        .groupBy("ag_id")
        .agg(F.count(F.lit(1)).alias("n_stays"))
        .select(
            "ag_id",
            F.when(a.between(0, 17), a * 5).when(a == 18, F.lit(90)).cast("int").alias("min_age"),
            F.when(a.between(0, 17), a * 5 + 4).when(a == 18, F.lit(110)).cast("int").alias("max_age"),
            "n_stays",
        )
    )


# Reference SQL (DuckDB dialect) stating what the simpler reports return, over
# tables registered under their own names; the tests compare the jobs with it.
ENTITY_PROFILE_SQL = """
SELECT patient_no, count(*) AS n_stays, avg(sex_id) AS mean_sex_id, avg(region_q_id) AS mean_region_q_id
FROM stays
WHERE exit_date BETWEEN DATE '2014-01-01' AND DATE '2016-12-31'
GROUP BY patient_no
"""

AGE_GROUP_BOUNDS_SQL = """
SELECT ag_id,
       CAST(CASE WHEN ag_id BETWEEN 0 AND 17 THEN 5 * ag_id WHEN ag_id = 18 THEN 90 END AS INTEGER) AS min_age,
       CAST(CASE WHEN ag_id BETWEEN 0 AND 17 THEN 5 * ag_id + 4 WHEN ag_id = 18 THEN 110 END AS INTEGER) AS max_age,
       count(*) AS n_stays
FROM stays WHERE ag_id IS NOT NULL GROUP BY ag_id
"""

LOOKUP_CODE_BLOCK_SQL = """
SELECT block_id, description, UNNEST(diagnosis_ids) AS diagnosis_id
FROM diagnosis_blocks WHERE contains(description, 'Diabetes')
"""

COHORT_COUNTS_SQL = """
WITH codes AS (SELECT DISTINCT UNNEST(diagnosis_ids) AS code FROM diagnosis_blocks WHERE block_id = 32),
s AS (
  SELECT region_q_id, sex_id,
         CAST(least(6, ceil((5 * ag_id + (DATE '2015-01-01' - exit_date) / 365.25) / 15)) AS INTEGER) AS band
  FROM stays
  WHERE exit_date BETWEEN DATE '2014-01-01' AND DATE '2016-12-31'
    AND region_q_id IS NOT NULL AND sex_id IS NOT NULL AND ag_id IS NOT NULL
    AND pri_diag_id IN (SELECT code FROM codes)
)
SELECT region_q_id, band, sex_id, count(*) AS n_stays, region_q_id NOT IN (-1, 0) AS in_report
FROM s GROUP BY region_q_id, band, sex_id
"""


def comorbidity_network(stays: DataFrame, blocks: DataFrame) -> DataFrame:
    """Every two diagnosis blocks that share a patient, and how much more often than by chance.

    ``relative_risk`` compares the patients with both blocks to what
    independent blocks would have; ``phi`` is their correlation over patients.
    """
    counted = stays.filter(F.col("exit_date").between(F.lit(WINDOW_START), F.lit(WINDOW_END))).select("patient_no", "pri_diag_id").distinct()
    n = counted.agg(F.count_distinct("patient_no").cast("double").alias("n"))
    codes = blocks.select("block_id", F.explode("diagnosis_ids").alias("pri_diag_id")).distinct()
    per_patient = counted.join(codes, "pri_diag_id").groupBy("patient_no").agg(F.array_sort(F.collect_set("block_id")).alias("blocks"))
    # single blocks are pairs with themselves, so one pass over the patients counts both
    later = lambda i: F.slice("blocks", i + 1, F.size("blocks"))
    pairs = F.flatten(F.transform("blocks", lambda a, i: F.transform(later(i), lambda b: F.struct(a.alias("block_a"), b.alias("block_b")))))
    counts = per_patient.select(F.explode(pairs).alias("p")).groupBy("p.block_a", "p.block_b").agg(F.count(F.lit(1)).alias("n_both"))
    single = counts.where("block_a = block_b")
    a, b = (single.select(F.col("block_a").alias(f"block_{s}"), F.col("n_both").alias(f"n_{s}")) for s in "ab")
    joined = counts.where("block_a < block_b").join(a, "block_a").join(b, "block_b").crossJoin(n)
    product = F.col("n_a") * F.col("n_b")
    root = F.sqrt(product * (F.col("n") - F.col("n_a")) * (F.col("n") - F.col("n_b")))
    return joined.select(
        "block_a", "block_b", "n_a", "n_b", "n_both",
        (F.col("n_both") * F.col("n") / product).alias("relative_risk"),
        F.when(root != 0, (F.col("n_both") * F.col("n") - product) / root).alias("phi"),
    )


COMORBIDITY_NETWORK_SQL = """
WITH s AS (SELECT patient_no, pri_diag_id FROM stays WHERE exit_date BETWEEN '2014-01-01' AND '2016-12-31'),
n AS (SELECT count(DISTINCT patient_no)::DOUBLE AS n FROM s),
h AS (SELECT DISTINCT patient_no, block_id FROM s
      JOIN (SELECT block_id, unnest(diagnosis_ids) AS code FROM diagnosis_blocks) ON code = pri_diag_id),
c AS (SELECT block_id, count(*) AS k FROM h GROUP BY block_id),
p AS (SELECT a.block_id AS block_a, b.block_id AS block_b, count(*) AS n_both
      FROM h a JOIN h b ON a.patient_no = b.patient_no AND a.block_id < b.block_id GROUP BY ALL)
SELECT block_a, block_b, a.k AS n_a, b.k AS n_b, n_both, n_both * n / (a.k * b.k) AS relative_risk,
       (n_both * n - a.k * b.k) / nullif(sqrt(a.k * b.k * (n - a.k) * (n - b.k)), 0) AS phi
FROM p JOIN c a ON a.block_id = block_a JOIN c b ON b.block_id = block_b, n
"""
