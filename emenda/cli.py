"""Run a job on the stored tables of a namespace: ``python -m emenda --schema hr bridge``."""

import inspect
import json
import logging
from argparse import ArgumentParser
from collections.abc import Callable, Sequence
from datetime import timedelta
from pathlib import Path
from typing import Literal, get_args, get_origin

from pyspark.sql.streaming import StreamingQuery

from emenda.commands import Commands
from emenda.functions.times import BRIDGE_INTERVAL
from emenda.model.spec import ObjectType, check_identifier
from emenda.model.workforce import WORKFORCE
from emenda.operators.search import PAGE_SIZE
from emenda.session import build_session
from emenda.sources.warehouse import Warehouse


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, then show or write its result, or await termination if it is a streaming query."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    types = WORKFORCE
    if args.model:
        types = {
            spec.name: spec
            for spec in map(ObjectType.from_dict, json.loads(args.model.read_text()))
        }
    if args.type not in types:
        parser.error(f"--type must be one of {', '.join(types)}")

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("emenda").setLevel(logging.INFO)
    warehouse = Warehouse(build_session(), args.catalog, args.schema, args.location)
    trigger_interval = None if args.once else timedelta(seconds=args.every)
    commands = Commands(
        warehouse, types, types[args.type], trigger_interval, args.files_per_batch
    )
    result = args.command(
        commands,
        **{
            param.name: getattr(args, param.name)
            for param in _get_command_parameters(args.command)
        },
    )
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif args.output:
        result.write.parquet(args.output)
    else:
        result.show(PAGE_SIZE, truncate=60)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="emenda", description=__doc__)
    parser.add_argument("--catalog", type=check_identifier, default="spark_catalog")
    parser.add_argument("--schema", type=check_identifier, required=True)
    parser.add_argument(
        "--location", help="folder of the tables; by default the schema's own"
    )
    parser.add_argument(
        "--model",
        type=Path,
        help="JSON list of type declarations; by default the workforce model",
    )
    parser.add_argument("--type", default="employee", help="the type to work on")
    parser.add_argument(
        "--output",
        help="write the whole result to this new folder instead of showing its first rows",
    )
    parser.add_argument(
        "--every",
        type=float,
        default=BRIDGE_INTERVAL.total_seconds(),
        help="seconds between batches",
    )
    parser.add_argument(
        "--once", action="store_true", help="stop a stream when it has caught up"
    )
    parser.add_argument(
        "--files-per-batch",
        type=int,
        default=1000,
        help="the most files in one batch of a stream",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, command in vars(Commands).items():
        if name.startswith("_"):
            continue
        subparser = subparsers.add_parser(
            name.replace("_", "-"), help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for param in _get_command_parameters(command):
            flag = f"--{param.name.replace('_', '-')}"
            is_required = param.default is param.empty
            subparser.add_argument(
                flag,
                required=is_required,
                default=param.default,
                **_get_argparse_kwargs(param.annotation),
            )
    return parser


def _get_command_parameters(command: Callable) -> list[inspect.Parameter]:
    return list(inspect.signature(command).parameters.values())[1:]


def _get_argparse_kwargs(annotation: object) -> dict:
    if get_origin(annotation) is Literal:
        return {"choices": get_args(annotation)}
    return {bool: {"action": "store_true"}, Sequence[str]: {"nargs": "+"}}.get(
        annotation, {}
    )
