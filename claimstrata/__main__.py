"""Command-line entry point for schedulers: `python -m claimstrata --config lake.yml --layer silver`."""

from __future__ import annotations

import argparse
import logging
import sys
from collections.abc import Sequence

from claimstrata.jobs.runner import ALL_LAYERS, run_layers, withdraw_delivery
from claimstrata.quality.gate import QualityGateError
from claimstrata.session import build_session
from claimstrata.settings import LAYERS, load_settings

# Lets a scheduler distinguish a data quality failure, which a retry will not fix, from a crash.
EXIT_QUALITY_GATE_FAILED = 3


def main(argv: Sequence[str] | None = None) -> int:
    """Run the selected layers, or roll back a delivery, and return the exit code."""
    parser = argparse.ArgumentParser(
        prog="claimstrata", description="Bring the claims lake up to date."
    )
    parser.add_argument(
        "--config", required=True, help="YAML file with the lake's settings"
    )
    parser.add_argument("--layer", default=ALL_LAYERS, choices=(*LAYERS, ALL_LAYERS))
    parser.add_argument(
        "--run-time",
        help="scheduled time of the run in ISO form; pass the same on a retry",
    )
    parser.add_argument(
        "--withdraw",
        metavar="TIME",
        help="take the delivery of this time back out, in place of a run",
    )
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("claimstrata").setLevel(logging.INFO)
    settings = load_settings(args.config)
    try:
        if args.withdraw:
            withdraw_delivery(build_session(settings.spark), settings, args.withdraw)
        else:
            run_layers(
                build_session(settings.spark), settings, args.layer, args.run_time
            )
    except QualityGateError as exc:
        print(exc, file=sys.stderr)
        return EXIT_QUALITY_GATE_FAILED
    return 0


if __name__ == "__main__":
    sys.exit(main())
