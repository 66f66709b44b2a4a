"""Command-line interface for running batch jobs, streaming jobs and named queries."""

import argparse
import importlib
import inspect
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from cellweave import queries
from cellweave.functions.randomness import DEFAULT_SEED
from cellweave.jobs import accumulating, loading, multiply, records, sweep
from cellweave.queries.inputs import operands, read_registered_size
from cellweave.session import build_session
from cellweave.sources.matrices import MatrixSink
from cellweave.sources.tables import (
    read_table,
    read_tables,
    stream_table,
    table_location,
)
from cellweave.sources.workspace import Workspace
from cellweave.streaming import matching, monitoring, products
from cellweave.streaming.loading import start_bulk_load

_MULTIPLY_TABLES = ("matrix_a", "matrix_b", "run_params")

# Stream name -> (start function, {input table: is_streaming}), with inputs in argument order.
_STREAMS = {
    "bulk-load": (start_bulk_load, {"bulk_requests": True}),
    "static-multiply": (
        products.start_static_multiply,
        {"matrix_a": True, "matrix_b": False},
    ),
    "product-refresh": (
        products.start_product_refresh,
        {"matrix_a": False, "matrix_b": False, "cell_writes": True},
    ),
    "matrix-profiles": (monitoring.start_matrix_profiles, {"cell_writes": True}),
    "write-windows": (monitoring.start_write_windows, {"cell_writes": True}),
    "sweep-progress": (
        monitoring.start_sweep_progress,
        {"sweep_draws": True, "sweep_trials": False},
    ),
    "run-matching": (
        matching.start_run_matching,
        {"run_params": True, "run_results": True},
    ),
}


def get_named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all built-in queries, keyed by function name."""
    modules = (
        importlib.import_module(f"{queries.__name__}.{module.name}")
        for module in pkgutil.iter_modules(queries.__path__)
        if module.name != "inputs"
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="cellweave", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, summary: str, needs_data: bool = True, needs_workspace: bool = True
    ):
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        if needs_data:
            subparser.add_argument(
                "--data", required=True, help="folder with the NAME.parquet tables"
            )
        if needs_workspace:
            subparser.add_argument(
                "--workspace", required=True, help="folder for the stored results"
            )
        return subparser

    add_command(
        "list", "list the named queries", needs_data=False, needs_workspace=False
    )
    query_cmd = add_command("query", "run a named query", needs_workspace=False)
    query_cmd.add_argument("name", choices=sorted(get_named_queries()), metavar="NAME")
    query_cmd.add_argument("--output", help="new folder for the result as Parquet")

    multiply_cmd = add_command(
        "multiply", "multiply matrix_a by matrix_b and record the run"
    )
    multiply_cmd.add_argument(
        "--operands", nargs=2, metavar=("A", "B"), help="other operands to read"
    )
    stored_cmd = add_command(
        "multiply-stored",
        "multiply what a load or a sweep has stored",
        needs_data=False,
    )
    load_multiply_cmd = add_command(
        "load-multiply", "load bulk requests and multiply the loaded operands"
    )
    for cmd in (multiply_cmd, stored_cmd, load_multiply_cmd):
        cmd.add_argument("--run-id", help="makes the run safe to repeat")
        cmd.add_argument(
            "--format", default="parquet", help="the operands' data source"
        )
        cmd.add_argument("--value-type", choices=("long", "double"), default="long")
        cmd.add_argument(
            "--option", action="append", help="KEY=VALUE for the data source"
        )
        cmd.add_argument(
            "--product", help="where the product goes, if not the workspace"
        )
        cmd.add_argument(
            "--product-format", help="its data source, if not the operands'"
        )
        cmd.add_argument("--product-option", action="append", help="its own KEY=VALUE")
        cmd.add_argument(
            "--product-mode",
            default="errorifexists",
            help="Spark's save mode for a connector",
        )
    staged_cmd = add_command(
        "multiply-in-stages", "multiply matrix_a by matrix_b in resumable stages"
    )
    staged_cmd.add_argument(
        "--run-id", required=True, help="names the product, and resumes it"
    )
    staged_cmd.add_argument("--stages", type=int, default=8)
    sweep_cmd = add_command(
        "sweep", "draw, multiply and record at a range of sizes", needs_data=False
    )
    sweep_cmd.add_argument("--sizes", type=int, nargs="+", default=sweep.DEFAULT_SIZES)
    sweep_cmd.add_argument(
        "--elem-max", type=int, default=10, help="limit of the drawn values"
    )
    sweep_cmd.add_argument("--sweep-id", help="tells sweeps with equal settings apart")
    sweep_cmd.add_argument(
        "--factors", type=float, nargs="+", default=[1.0], help="scale the density"
    )
    generate_cmd = add_command(
        "generate", "draw and store operands for the planned trials"
    )
    for cmd in (multiply_cmd, stored_cmd, load_multiply_cmd, sweep_cmd):
        cmd.add_argument("--nodes", type=int, default=1, help="cluster size to record")
    for cmd in (sweep_cmd, generate_cmd):
        cmd.add_argument("--seed", type=int, default=DEFAULT_SEED)

    add_command(
        "multiply-documents", "multiply two matrices given as raw JSON documents"
    )
    add_command("validate", "split the operands into sound rows and a quarantine")
    add_command("replay", "multiply and record the trials from their recorded draws")
    add_command(
        "register", "upsert the parameter records, the newest of which sizes a multiply"
    )
    history_cmd = add_command(
        "import-history", "take over parameter and run logs, period by period"
    )
    history_cmd.add_argument(
        "--source", default="history", help="tells several logs apart"
    )
    add_command("bulk-load", "load bulk requests into named matrices")
    add_command("bulk-export", "turn the write log into bulk requests")
    add_command("apply-writes", "upsert the write log into the stored operands")
    stream_cmd = add_command(
        "stream", "keep stored tables current as input files arrive"
    )
    stream_cmd.add_argument("name", choices=_STREAMS)
    stream_cmd.add_argument(
        "--interval", help="such as '1 minute'; without it, stop when caught up"
    )
    return parser


def _parse_options(pairs: Sequence[str] | None) -> dict[str, str]:
    return dict(pair.split("=", 1) for pair in pairs or [])


def _build_sink(args: argparse.Namespace) -> MatrixSink | None:
    """Build the product sink, or return None if ``--product`` is not set.

    Unless ``--product-format`` is set, the sink inherits the operands' format and options.
    ``--product-option`` values take precedence over inherited options.
    """
    if not args.product:
        return None
    options = _parse_options(
        None if args.product_format else args.option
    ) | _parse_options(args.product_option)
    return MatrixSink(
        args.product, args.product_format or args.format, options, args.product_mode
    )


def _run_job(workspace: Workspace, args: argparse.Namespace) -> DataFrame:
    spark = workspace.spark

    def read_inputs(*names: str) -> list[DataFrame]:
        return read_tables(spark, args.data, *names)

    def get_run_settings() -> tuple:
        options = _parse_options(args.option)
        return (
            args.nodes,
            args.run_id,
            args.format,
            args.value_type,
            options,
            _build_sink(args),
        )

    match args.command:
        case "multiply":
            a, b, params = (table_location(args.data, t) for t in _MULTIPLY_TABLES)
            locations = *(args.operands or (a, b)), params, args.workspace
            return multiply.multiply_job(spark, *locations, *get_run_settings())
        case "multiply-in-stages":
            a, b = operands(spark, args.data)
            return accumulating.multiply_in_stages(
                workspace, a, b, args.run_id, args.stages
            )
        case "multiply-stored":
            return multiply.multiply_stored(workspace, *get_run_settings())
        case "load-multiply":
            inputs = read_inputs("bulk_requests", "run_params")
            return multiply.load_multiply_job(workspace, *inputs, *get_run_settings())
        case "multiply-documents":
            n = read_registered_size(spark, args.data)
            return multiply.multiply_documents_job(
                workspace, *read_inputs("matrix_docs"), n
            )
        case "validate":
            n = read_registered_size(spark, args.data)
            return multiply.validate_operands_job(
                workspace, *operands(spark, args.data), n
            ).faulty
        case "sweep":
            settings = args.elem_max, args.seed, args.nodes, args.sweep_id, args.factors
            return sweep.density_benchmark_job(workspace, args.sizes, *settings)
        case "generate":
            return sweep.generate_operands_job(
                workspace, *read_inputs("sweep_trials"), args.seed
            )
        case "replay":
            return sweep.sweep_replay_job(
                workspace, *read_inputs("sweep_trials", "sweep_draws")
            )
        case "register":
            records.register_params(workspace, *read_inputs("run_params"))
            return records.params_table(workspace).read()
        case "import-history":
            logs = read_inputs("run_params", "run_results")
            imported_df = records.import_history_job(workspace, *logs, args.source)
            return imported_df.groupBy("write_label").count()
        case "bulk-load":
            loaded_df = loading.bulk_load_job(workspace, *read_inputs("bulk_requests"))
            loading.store_loaded_operands(workspace, workspace.matrices())
            return loaded_df
        case "bulk-export":
            return loading.bulk_export_job(workspace, *read_inputs("cell_writes"))
        case "apply-writes":
            inputs = read_inputs("matrix_a", "matrix_b", "cell_writes")
            return loading.apply_writes_job(workspace, *inputs)
    raise ValueError(f"Unknown job {args.command!r}.")


def _run_stream(workspace: Workspace, args: argparse.Namespace) -> None:
    start_stream, tables = _STREAMS[args.name]
    inputs = (
        (stream_table if is_streaming else read_table)(workspace.spark, args.data, name)
        for name, is_streaming in tables.items()
    )
    start_stream(workspace, *inputs, interval=args.interval).awaitTermination()


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command and show the first rows of its result."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in sorted(get_named_queries().items()):
            print(f"{name:24}{query.__doc__}")
    elif args.command == "query":
        result_df = get_named_queries()[args.name](build_session(), args.data)
        if args.output:
            result_df.write.parquet(args.output)
        else:
            result_df.show()
    elif args.command == "stream":
        _run_stream(Workspace(build_session(), args.workspace), args)
    else:
        _run_job(Workspace(build_session(), args.workspace), args).show()
