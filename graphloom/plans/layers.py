"""The order of a corpus by its imports: layers of files that need only lower ones, and import cycles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphloom.operators.imports import IMPORT_SCHEMA, import_batches
from graphloom.plans.discovery import with_text
from graphloom.plans.impact import repository
from graphloom.plans.numbering import with_running_totals
from graphloom.plans.reach import member_sets, passed_on
from graphloom.session import materialize, ship_package


def import_layers(corpus: DataFrame) -> DataFrame:
    """Per file: the files it imports, its layer, and the number of files in its import cycle (1 without one)."""
    texts = materialize(with_text(corpus).select(F.col("relative_path").alias("file_path"), "text"), "texts")
    needs = materialize(needed_files(texts), "needs")
    cycles = materialize(import_cycles(needs), "cycles")
    cycle_of = lambda end: F.coalesce(F.col(f"{end}_cycle"), F.col(end)).alias(end)
    joined = needs
    for end in ("file", "needed"):
        joined = joined.join(cycles.select(F.col("file").alias(end), F.col("cycle").alias(f"{end}_cycle")), end, "left")
    between = joined.select(cycle_of("file"), cycle_of("needed")).filter("file <> needed").distinct()
    layers, _ = peeled(materialize(between, "needs"))
    imports = needs.groupBy(F.col("file").alias("file_path")).agg(F.count(F.lit(1)).alias("imports"))
    sizes = cycles.groupBy("cycle").agg(F.count(F.lit(1)).alias("cycle_files"))
    placed = texts.select("file_path", F.col("file_path").alias("file")).join(cycles, "file", "left").join(sizes, "cycle", "left")
    placed = placed.withColumn("file", F.coalesce("cycle", "file")).join(layers, "file", "left").join(imports, "file_path", "left")
    zero = F.lit(0)
    return placed.select(
        "file_path", F.coalesce("imports", zero.cast("long")).alias("imports"), F.coalesce("layer", zero).alias("layer"),
        F.coalesce("cycle_files", F.lit(1).cast("long")).alias("cycle_files"),
    )


def needed_files(texts: DataFrame) -> DataFrame:
    """(file, needed): the files of its repository that each file (file_path, text) imports."""
    spark = texts.sparkSession
    ship_package(spark)
    parts = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    wanted = texts.repartition(parts, "file_path").mapInArrow(import_batches, IMPORT_SCHEMA)
    wanted = materialize(wanted.withColumn("repository", repository(F.col("file_path"))), "imports")

    module = F.regexp_replace("file_path", r"(/__init__)?\.py$", "")
    modules = texts.select(F.col("file_path").alias("needed"), repository(F.col("file_path")).alias("repository"), module.alias("module"))
    packages = texts.filter(F.col("file_path").endswith("/__init__.py")).select(module.alias("above"))
    # A name may start anywhere in a path, but not inside a package.
    steps = F.split("module", "/")
    ends = modules.select("*", F.explode(F.sequence(F.lit(1), F.size(steps))).alias("start")).select(
        "repository", "needed", F.lit(False).alias("exact"), F.array_join(F.slice(steps, 1, F.col("start") - 1), "/").alias("above"),
        F.array_join(F.slice(steps, F.col("start"), F.size(steps)), "/").alias("target"),
    ).join(packages, "above", "left_anti")
    whole = modules.select("repository", "needed", F.lit(True).alias("exact"), F.col("module").alias("target"))
    known = materialize(ends.drop("above").unionByName(whole), "modules")

    key = ["repository", "exact", "target"]
    named = wanted.join(known, key).select("file_path", "needed")
    instead = wanted.join(known, key, "left_anti").select("file_path", "repository", "exact", F.col("otherwise").alias("target")).distinct()
    found = named.unionByName(instead.join(known, key).select("file_path", "needed"))
    return found.filter("file_path <> needed").select(F.col("file_path").alias("file"), "needed").distinct()


def peeled(needs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Removes files that need nothing, layer by layer: (file, layer) above layer 0, and the needs that never go."""
    left, layer, lost = needs, 0, []
    while True:
        ready = left.select(F.col("needed").alias("file")).distinct().join(left.select("file"), "file", "left_anti")
        ready = materialize(ready, "ready")
        if ready.isEmpty():
            break
        layer += 1
        met = ready.withColumnRenamed("file", "needed")
        lost.append(left.join(met, "needed", "left_semi").select("file", F.lit(layer).alias("layer")))
        left = materialize(left.join(met, "needed", "left_anti"), "needs")
    layers = needs.select("file", F.lit(0).alias("layer")).limit(0)
    for part in lost:
        layers = layers.unionByName(part)
    stuck = left.select("file").distinct()
    return layers.groupBy("file").agg(F.max("layer").alias("layer")).join(stuck, "file", "left_anti"), left


def import_cycles(needs: DataFrame) -> DataFrame:
    """(file, cycle): files that need each other, directly or through others, named by the first of them."""
    turned = lambda links: links.select(F.col("needed").alias("file"), F.col("file").alias("needed"))
    # Files before and after all cycles are peeled off first, so that few are left to follow.
    links = turned(peeled(turned(peeled(needs)[1]))[1])
    files = links.select("file").unionAll(links.select("needed")).distinct()
    numbered = materialize(with_running_totals(files, ["file"], before=F.lit(1)), "numbered")
    members = links.join(numbered, "file").select(F.col("needed").alias("node"), F.lit(0).alias("kind"), (F.col("before") + 1).alias("member"))
    needing = passed_on(materialize(member_sets(members), "needing"), links.select(F.col("file").alias("node"), F.col("needed").alias("next")))
    # Files of one cycle are needed by the same files, themselves included.
    bucket = F.struct("bucket", F.md5("members").alias("digest"))
    same = needing.groupBy(F.col("node").alias("file")).agg(F.sha2(F.to_json(F.sort_array(F.collect_list(bucket))), 256).alias("needed_by"))
    own = numbered.withColumn("bucket", F.bitmap_bucket_number(F.col("before") + 1)).join(
        needing.withColumnRenamed("node", "file"), ["file", "bucket"]
    )
    position = F.bitmap_bit_position(F.col("before") + 1)
    byte = F.conv(F.hex(F.substring("members", F.floor(position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    in_cycle = own.filter(F.call_function("getbit", byte, (position % 8).cast("int")) == 1).select("file").join(same, "file")
    names = in_cycle.groupBy("needed_by").agg(F.min("file").alias("cycle"))
    return in_cycle.join(names, "needed_by").select("file", "cycle")
