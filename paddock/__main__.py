"""Command line: ``python -m paddock QUERY DATA_DIR [--show N]`` prints a
query's result, ``--set year=2024`` (repeatable) sets one of its parameters (``years=2023,2024`` a list), and
``python -m paddock sql_over_tables DATA_DIR --set "query=SELECT ..."`` runs SQL;
``python -m paddock pipeline DATA_DIR OUT_DIR`` stores the
curated tables and writes the exports."""

from __future__ import annotations

import argparse

from paddock import jobs, pipeline, streaming
from paddock.session import build_session


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="paddock")
    parser.add_argument("query")
    parser.add_argument("data_dir")
    parser.add_argument("out_dir", nargs="?")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master", default=None)
    parser.add_argument("--set", action="append", default=[],
                        metavar="NAME=VALUE")
    args = parser.parse_args(argv)
    spark = build_session(master=args.master)
    if args.query == "pipeline":
        if not args.out_dir:
            parser.error("pipeline needs OUT_DIR")
        pipeline.run_all(spark, args.data_dir, args.out_dir)
        return
    fn = getattr(jobs, args.query, None) or getattr(streaming, args.query,
                                                    None)
    if fn is None or args.query.startswith("_"):
        parser.error(f"unknown query {args.query!r}")
    settings = dict(pair.split("=", 1) for pair in args.set)
    settings = {name: _value(name, text) for name, text in settings.items()}
    fn(spark, args.data_dir, **settings).show(args.show, truncate=False)


def _value(name: str, text: str):
    """A number or a text; for ``names`` and ``years`` a list of them, parted
    by commas."""
    if name in ("names", "years"):
        return [_value("", part) for part in text.split(",")]
    return int(text) if text.lstrip("-").isdigit() else text


if __name__ == "__main__":
    main()
