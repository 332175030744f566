"""Run any job from the command line: ``python -m datalathe JOB --data-dir DIR``."""

from datalathe.cli import main

main()
