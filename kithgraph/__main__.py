"""Run a job with `python -m kithgraph`, or pass this file to `spark-submit`."""

from kithgraph.cli import main

if __name__ == "__main__":
    main()
