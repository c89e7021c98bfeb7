"""Command-line interface to list jobs, run a single job, or run pending stages of the review workflow."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import is_dataclass
from pathlib import Path
from typing import Any

import yaml

from opinionflow import jobs
from opinionflow.plans.sentiment.workflow import MAIN_STAGES, Workflow, WorkflowSettings
from opinionflow.session import build_session
from opinionflow.settings import require_choice, with_overrides
from opinionflow.sources.language_models import HostedModel
from opinionflow.sources.sinks import show, write_table


def build_job_arguments(
    job: Callable, overrides: Mapping[str, Any], output_dir: str
) -> dict[str, Any]:
    """Build a job's keyword arguments from settings overrides, merging mappings into dataclass defaults."""
    parameters = dict(list(inspect.signature(job).parameters.items())[2:])
    default_paths = {"output_dir": output_dir} if "output_dir" in parameters else {}
    if "run_log" in parameters:
        default_paths["run_log"] = f"{output_dir}/runs"
    arguments = {}
    for name, value in overrides.items():
        require_choice("setting", name, parameters)
        if name == "language_model":
            arguments[name] = HostedModel(**value)
        elif is_dataclass(parameters[name].default):
            arguments[name] = with_overrides(parameters[name].default, value)
        else:
            arguments[name] = value
    return {**default_paths, **arguments}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="opinionflow", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name every job and say what it does")
    run = subparsers.add_parser(
        "run", help="run one job and write its result to OUTPUT/result"
    )
    run.add_argument("job", choices=jobs.__all__, metavar="JOB")
    workflow = subparsers.add_parser(
        "workflow", help="run stages of the review workflow, skipping finished ones"
    )
    workflow.add_argument(
        "stages",
        nargs="*",
        metavar="STAGE",
        help="a stage, or 'all'; by default up to the model",
    )
    for subparser in (run, workflow):
        subparser.add_argument(
            "--data", required=True, help="the folder of input tables"
        )
        subparser.add_argument("--output", required=True, help="the folder to write to")
        subparser.add_argument(
            "--settings",
            type=Path,
            help="a YAML or JSON file with the settings to change",
        )
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit sets it"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. Settings are validated before Spark starts."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name in jobs.__all__:
            print(f"{name}: {inspect.getdoc(getattr(jobs, name)).splitlines()[0]}")
        return

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("opinionflow").setLevel(logging.INFO)
    overrides = (
        args.settings and yaml.safe_load(args.settings.read_text(encoding="utf-8"))
    ) or {}
    if args.command == "run":
        job = getattr(jobs, args.job)
        job_kwargs = build_job_arguments(job, overrides, args.output)
        result_df = job(build_session(args.master), args.data, **job_kwargs)
        show(args.job, write_table(result_df, f"{args.output}/result"))
    else:
        settings = with_overrides(WorkflowSettings(), overrides)
        workflow = Workflow(
            build_session(args.master), args.data, args.output, settings
        )
        stages = (
            list(workflow.stages)
            if args.stages == ["all"]
            else args.stages or MAIN_STAGES
        )
        workflow.run(*stages)
        for name in stages:
            print(
                f"{name}: {'built' if name in workflow.built else 'up to date'} in {workflow.folder(name)}"
            )
