"""Command line: ``python -m ripplekit JOB DATA_DIR [OUTPUT]``.

Runs one job on the Parquet tables in DATA_DIR and either shows the first rows
or writes the result as Parquet to OUTPUT.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from ripplekit.plans.catalog import JOBS
from ripplekit.session import RECOMMENDED_CONF, ensure_checkpoint_dir


def main() -> None:
    parser = argparse.ArgumentParser(prog="ripplekit")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("data_dir")
    parser.add_argument("output", nargs="?")
    args = parser.parse_args()
    builder = SparkSession.builder.appName(f"ripplekit-{args.job}")
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    result = JOBS[args.job](spark, args.data_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(20, truncate=False)


if __name__ == "__main__":
    main()
