"""Command-line entry point for the corpus jobs."""

from riskloom import cli
from riskloom.llm.jobs import JOBS

if __name__ == "__main__":
    raise SystemExit(
        cli.main(
            parser=cli.build_parser(
                JOBS, "riskloom.llm", "Training data from a raw corpus."
            )
        )
    )
