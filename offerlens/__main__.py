"""Run one job from the command line.

    python -m offerlens JOB DATA_DIR [--out FOLDER] [--param NAME=VALUE ...]

Without ``--out`` the first rows are printed; with it the result is written
as Parquet.  Parameters are passed to the job by name (integers are parsed).
"""

from __future__ import annotations

import argparse
import inspect

from offerlens.plans import build, catalog, feeds, offers, searches
from offerlens.session import local_session

MODULES = (offers, feeds, catalog, searches, build)


def jobs() -> dict:
    found = {}
    for module in MODULES:
        for name, fn in vars(module).items():
            if inspect.isfunction(fn) and fn.__module__ == module.__name__ and not name.startswith("_"):
                params = list(inspect.signature(fn).parameters)
                if params[:2] == ["spark", "data_dir"]:
                    found[name] = fn
    return found


def _value(text: str):
    try:
        return int(text)
    except ValueError:
        return text


def main() -> None:
    known = jobs()
    parser = argparse.ArgumentParser(prog="offerlens", description="Run one offerlens job.")
    parser.add_argument("job", choices=sorted(known))
    parser.add_argument("data_dir")
    parser.add_argument("--out")
    parser.add_argument("--param", action="append", default=[], metavar="NAME=VALUE")
    args = parser.parse_args()
    params = dict(p.split("=", 1) for p in args.param)
    spark = local_session()
    df = known[args.job](spark, args.data_dir, **{k: _value(v) for k, v in params.items()})
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(20, truncate=False)


if __name__ == "__main__":
    main()
