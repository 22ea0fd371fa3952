"""Command-line entry point: ``python -m limnotrend JOB INPUT_DIR OUTPUT_DIR [SETTINGS]``."""

import argparse
import dataclasses
import inspect
import logging
from collections.abc import Sequence

from limnotrend.jobs import get_all_jobs
from limnotrend.plans.method import PUBLISHED, Method
from limnotrend.session import build_session
from limnotrend.sources.outputs import Output


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, write its result under ``OUTPUT_DIR/results/JOB`` and print the output path."""
    jobs = get_all_jobs()
    summaries = [
        f"  {name}\n      {inspect.getdoc(job).splitlines()[0]}"
        for name, job in jobs.items()
    ]
    parser = argparse.ArgumentParser(
        prog="limnotrend",
        description="Find long-term trends in freshwater monitoring data.",
        epilog="\n".join(["jobs:", *summaries]),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=jobs, metavar="job", help="one of the jobs below"
    )
    parser.add_argument("input_dir", help="the folder with the input tables")
    parser.add_argument(
        "output_dir", help="the folder for results, tables and deliveries"
    )
    settings = dataclasses.fields(Method)
    for setting in settings:
        type_kwargs = (
            {"action": "store_true"}
            if setting.type is bool
            else {"type": setting.type, "metavar": "N"}
        )
        help_text = f"{setting.metadata['meaning']} (default: {setting.default})"
        parser.add_argument(
            f"--{setting.name.replace('_', '-')}",
            default=setting.default,
            help=help_text,
            **type_kwargs,
        )
    args = parser.parse_args(argv)

    job = jobs[args.job]
    method = Method(
        **{setting.name: getattr(args, setting.name) for setting in settings}
    )
    job_params = inspect.signature(job).parameters
    if method != PUBLISHED and "method" not in job_params:
        parser.error(f"{args.job} has no settings")
    job_kwargs = {"output_dir": args.output_dir, "method": method}

    logging.basicConfig(level=logging.WARNING)
    spark = build_session()
    result_df = job(
        spark,
        args.input_dir,
        **{name: value for name, value in job_kwargs.items() if name in job_params},
    )
    print(
        Output(spark, f"{args.output_dir}/results/{args.job}")
        .write(result_df.write.format("parquet"))
        .path
    )


if __name__ == "__main__":
    main()
