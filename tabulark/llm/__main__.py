"""Run a corpus job from the command line."""

from tabulark.cli import main
from tabulark.llm.queries import JOBS

main(jobs={job.__name__: job for job in JOBS})
