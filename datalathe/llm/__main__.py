"""Run a corpus job from the command line: ``python -m datalathe.llm JOB``."""

from datalathe.cli import main
from datalathe.llm import jobs

main(modules=[jobs])
