"""The matrix job: tagged text directories in, product directory out.

``run_mm_job`` reads the left and right directories' lines, quarantines bad
lines, assigns entries to operands by tag letter, multiplies, and writes
the result directory (``data/`` and ``size``). All files are written to an attempt
folder beside the result directory, which appears by one rename. It is therefore
whole or absent wherever a run stops, even when its process is killed, and a rerun
gives exactly the uninterrupted result.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickgrid.functions.text import FLOAT_FORMAT, validate_float_format
from tickgrid.operators import matrix as M
from tickgrid.plans.tables import load
from tickgrid.session import materialize, run_concurrently, work_path
from tickgrid.sources import hadoop_fs
from tickgrid.sources import matrix_text as MT
from tickgrid.sources.matrix_files import write_matrix
from tickgrid.sources.text_lines import read_lines

DEFAULT_TAGS = "ABC"
DEFAULT_FORMAT = "%.3f"


class JobStopped(RuntimeError):
    """Raised by a run asked to stop after one of its passes."""


def _dir_lines(spark: SparkSession, source: str | DataFrame, names: list[str]) -> DataFrame:
    if isinstance(source, DataFrame):
        return source
    return read_lines(spark, [f"{source.rstrip('/')}/{n}" for n in names])


def operands(
    lines: DataFrame, left: str, right: str, tags: str = DEFAULT_TAGS
) -> tuple[M.Matrix, M.Matrix, DataFrame]:
    """Left and right operands from the lines of two matrix directories.

    Returns ``(a, b, bad)``: ``bad`` lists lines that are unparsable, carry
    another tag, or fall outside their operand's shape, with the reason.
    """
    if len(tags) != 3 or tags[0] == tags[1]:
        raise ValueError(f"tags must be three letters with distinct left and right: {tags!r}")
    shapes = MT.read_shapes(lines)
    (am, an), (bm, bn) = M.shape_of(shapes, left), M.shape_of(shapes, right)
    if an != bm:
        raise ValueError(f"inner dimensions differ: {am}x{an} times {bm}x{bn}")
    entries = MT.classify_entries(lines).where(F.col("mtx").isin(left, right))
    lt, rt = F.lit(tags[0]), F.lit(tags[1])
    rows = F.when(F.col("tag") == lt, F.lit(am)).when(F.col("tag") == rt, F.lit(bm))
    cols = F.when(F.col("tag") == lt, F.lit(an)).when(F.col("tag") == rt, F.lit(bn))
    reason = (
        F.when(F.col("reason").isNotNull(), F.col("reason"))
        .when(rows.isNull(), F.lit("tag"))
        .when((F.col("i") >= rows) | (F.col("j") >= cols), F.lit("index"))
    )
    checked = entries.withColumn("reason", reason)
    good = checked.where(F.col("reason").isNull())
    a = M.Matrix(M.dedupe_cells(good.where(F.col("tag") == lt).select("i", "j", "value")), am, an)
    b = M.Matrix(M.dedupe_cells(good.where(F.col("tag") == rt).select("i", "j", "value")), bm, bn)
    bad = checked.where(F.col("reason").isNotNull()).select("file_path", "line_no", "line", "reason")
    return a, b, bad


def run_mm_job(
    spark: SparkSession,
    source: str | DataFrame,
    output: str,
    left: str = "A",
    right: str = "B",
    tags: str = DEFAULT_TAGS,
    float_format: str = DEFAULT_FORMAT,
    groups: int = 1,
    num_files: int = 1,
    stop_after: str | None = None,
) -> M.Matrix:
    """Multiply directory ``left`` by ``right`` and write the product to ``output``.

    ``source`` is the folder holding both directories, or a table of their
    lines. Pass 1 computes the product cells (blocked over tiles when
    ``groups > 1``) and checkpoints them; pass 2 formats and writes them.
    ``output/quarantine`` receives the bad lines. ``stop_after`` ("pass1" or
    "pass2") stops the run there, to exercise restarts. A run that fails removes
    its attempt folder; one that is killed leaves it as ``_attempt-...`` beside
    ``output``, where no reader or later run looks. Fails if ``output`` exists.
    """
    if not validate_float_format(float_format):
        raise ValueError(f"not one floating-point conversion: {float_format!r}")
    root = output.rstrip("/")
    if hadoop_fs.exists(spark, root):
        raise FileExistsError(f"{root} exists; name a new folder for the product")
    lines = _dir_lines(spark, source, [left, right])
    a, b, bad = operands(lines, left, right, tags)
    if groups > 1:
        c = M.multiply_blocked(a, b, groups=groups)
    else:
        c = M.multiply(a, b)
    c = M.Matrix(materialize(c.cells), c.n_rows, c.n_cols)
    if stop_after == "pass1":
        raise JobStopped("stopped after pass 1")
    parent, _, name = root.rpartition("/")
    attempt = f"{parent}{'/' if parent or root.startswith('/') else ''}_attempt-{name}-{uuid.uuid4().hex[:12]}"
    try:
        bad.write.mode("errorifexists").parquet(f"{attempt}/quarantine")
        write_matrix(c, attempt, tags[2], float_format, num_files)
        if stop_after == "pass2":
            raise JobStopped("stopped after pass 2")
        hadoop_fs.rename(spark, attempt, root)
    finally:
        if hadoop_fs.exists(spark, attempt):
            hadoop_fs.remove_own(spark, attempt)
    return c


def _store_lines(spark, tables_dir) -> DataFrame:
    return load(spark, tables_dir, "mtx_lines")


def mm_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The matrix job: store/G times store/H, written as a result directory."""
    c = run_mm_job(spark, _store_lines(spark, tables_dir), work_path(spark, "mm-job"), "G", "H")
    return c.cells


def mm_job_rerun(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The matrix job stopped in each pass and rerun: the result of one clean run."""
    lines = materialize(_store_lines(spark, tables_dir))
    out = work_path(spark, "mm-job-rerun")
    for stop in ("pass1", "pass2"):
        try:
            run_mm_job(spark, lines, out, "G", "H", stop_after=stop)
        except JobStopped:
            pass
    return run_mm_job(spark, lines, out, "G", "H").cells


def mtx_text_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Good entry lines of every matrix directory, typed."""
    return MT.scan_entries(_store_lines(spark, tables_dir))


def mtx_text_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entry lines that give no entry, with the first failing check: fields, index or value."""
    checks = {"field_count": "fields", "row": "index", "col": "index", "value": "value"}
    named = F.create_map([F.lit(x) for pair in checks.items() for x in pair])
    return MT.bad_entries(_store_lines(spark, tables_dir)).withColumn("reason", named[F.col("reason")])


def mtx_shape_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Declared shape of every matrix directory with a size file."""
    return MT.read_shapes(_store_lines(spark, tables_dir))


def mtx_read_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entries of store/G and store/H as one table, repeats kept."""
    return MT.entries_of(_store_lines(spark, tables_dir), ["G", "H"])


def mtx_product_text_zero(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(G times H) times the entry-less K: no cells, G's rows by K's columns."""
    lines = _store_lines(spark, tables_dir)
    shapes = MT.read_shapes(lines)
    good = MT.scan_entries(lines)
    mats = {}
    for name in ("G", "H", "K"):
        n_rows, n_cols = M.shape_of(shapes, name)
        mats[name] = M.clean(good.where(F.col("mtx") == name), n_rows, n_cols)
    gh = M.multiply(mats["G"], mats["H"], eps=None)
    c = M.multiply(gh, mats["K"])
    write_matrix(c, work_path(spark, "chain-zero"), "C", DEFAULT_FORMAT)
    return c.cells


def spec_checks(specs: DataFrame, shapes: DataFrame) -> DataFrame:
    """Each product configuration with the first failing check, or ok.

    Checks in order: ``matrix`` (a name is null or undeclared), ``shape``
    (inner dimensions differ), ``tags`` (not three letters, or left equals
    right), ``groups`` (not a positive integer), ``format`` (not one
    floating-point conversion). Nulls other than matrix names take defaults.
    """
    s = F.broadcast(shapes.select("mtx", "n_rows", "n_cols"))
    l = s.select(F.col("mtx").alias("left_mtx"), F.col("n_rows").alias("l_rows"), F.col("n_cols").alias("l_cols"))
    r = s.select(F.col("mtx").alias("right_mtx"), F.col("n_rows").alias("r_rows"), F.col("n_cols").alias("r_cols"))
    d = specs.join(l, "left_mtx", "left").join(r, "right_mtx", "left")
    tags = F.coalesce(F.col("tags"), F.lit(DEFAULT_TAGS))
    groups = F.trim(F.coalesce(F.col("groups"), F.lit("1")))
    fmt = F.coalesce(F.col("float_format"), F.lit(DEFAULT_FORMAT))
    reason = (
        F.when(F.col("l_rows").isNull() | F.col("r_rows").isNull(), F.lit("matrix"))
        .when(F.col("l_cols") != F.col("r_rows"), F.lit("shape"))
        .when(~tags.rlike(r"^[A-Za-z]{3}$") | (F.substring(tags, 1, 1) == F.substring(tags, 2, 1)), F.lit("tags"))
        .when(~groups.rlike(r"^[0-9]+$") | (groups.try_cast("bigint") <= 0) | groups.try_cast("bigint").isNull(), F.lit("groups"))
        .when(~fmt.rlike(FLOAT_FORMAT), F.lit("format"))
    )
    return d.select("spec_id", reason.isNull().alias("ok"), reason.alias("reason"))


def mm_spec_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every matrix product configuration checked before it runs."""
    return spec_checks(load(spark, tables_dir, "mm_specs"), load(spark, tables_dir, "mtx_shapes"))


def run_spec_batch(
    spark: SparkSession, specs: DataFrame, cells: DataFrame, shapes: DataFrame, output: str
) -> tuple[DataFrame, DataFrame]:
    """One product per valid configuration row, written with its own settings.

    Returns ``(cells tagged with spec_id, invalid specs with reason)``.
    Entries of a matrix are its rows in ``cells``; tags are not consulted.
    """
    checks = spec_checks(specs, shapes)
    rows = specs.join(checks, "spec_id").collect()
    invalid = [(int(r["spec_id"]), r["reason"]) for r in rows if not r["ok"]]
    def run(r):
        tags = r["tags"] or DEFAULT_TAGS
        fmt = r["float_format"] or DEFAULT_FORMAT
        groups = int((r["groups"] or "1").strip())
        files = int((r["num_reducers"] or "1").strip() or 1)
        a = M.from_tables(cells, shapes, r["left_mtx"])
        b = M.from_tables(cells, shapes, r["right_mtx"])
        c = M.multiply_blocked(a, b, groups=groups) if groups > 1 else M.multiply(a, b)
        c = M.Matrix(materialize(c.cells), c.n_rows, c.n_cols)
        write_matrix(c, f"{output}/spec={r['spec_id']}", tags[2], fmt, max(files, 1))
        return c.cells.select(F.lit(int(r["spec_id"])).cast("bigint").alias("spec_id"), "i", "j", "value")

    valid = sorted((r for r in rows if r["ok"]), key=lambda r: r["spec_id"])
    parts = run_concurrently([(lambda r=r: run(r)) for r in valid])
    schema = "spec_id bigint, i bigint, j bigint, value double"
    result = M.union_cells(parts) if parts else spark.createDataFrame([], schema)
    bad = spark.createDataFrame(invalid, "spec_id bigint, reason string")
    bad.write.mode("errorifexists").parquet(f"{output}/invalid")
    return result, bad


def mm_spec_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One matrix product per row of ``mm_specs``, tagged with the spec id."""
    result, _ = run_spec_batch(
        spark, load(spark, tables_dir, "mm_specs"), load(spark, tables_dir, "mtx_cells"),
        load(spark, tables_dir, "mtx_shapes"), work_path(spark, "mm-specs"),
    )
    return result
