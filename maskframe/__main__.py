"""Command line for submissions and training data.

    python -m maskframe segmentation --tables /data/tables --out /data/out/seg
    python -m maskframe classification --tables /data/tables --out /data/out/cls
    python -m maskframe cascade --tables /data/tables --out /data/out/cascade
    python -m maskframe training --labels /data/train.csv --out /data/out/train

Without ``--master`` the master comes from ``spark-submit``; on a cluster,
``spark.checkpoint.dir`` must name a shared folder (staged tables are written there).
"""

from __future__ import annotations

import argparse
import json
from dataclasses import asdict

from maskframe.plans.examples import run_training_preparation
from maskframe.plans.submit import run_cascaded_submission, run_classification_submission, run_segmentation_submission
from maskframe.session import build_session

SUBMISSIONS = {"segmentation": run_segmentation_submission, "classification": run_classification_submission, "cascade": run_cascaded_submission}


def main(argv=None) -> dict:
    parser = argparse.ArgumentParser(prog="maskframe", description="Build a submission CSV from model outputs, or training data from labels.")
    parser.add_argument("run", choices=[*SUBMISSIONS, "training"])
    parser.add_argument("--tables", help="folder holding the input Parquet tables")
    parser.add_argument("--labels", help="for training: native label CSV (file or folder) to read instead of the label table")
    parser.add_argument("--out", required=True, help="output folder for the CSV and the reports")
    parser.add_argument("--master", default=None, help="Spark master; leave unset under spark-submit")
    parser.add_argument("--shuffle-partitions", type=int, default=200)
    args = parser.parse_args(argv)
    if not args.tables and not (args.run == "training" and args.labels):
        parser.error("--tables is required")
    spark = build_session(args.master, shuffle_partitions=args.shuffle_partitions, app_name=f"maskframe-{args.run}")
    if args.run == "training":
        report = asdict(run_training_preparation(spark, args.tables, args.out, args.labels))
    else:
        report = asdict(SUBMISSIONS[args.run](spark, args.tables, args.out))
    print(json.dumps(report))
    return report


if __name__ == "__main__":
    main()
