"""The corpus queries as commands: `python -m tremorlake.llm --help`."""

from tremorlake.cli import find_module_jobs, main
from tremorlake.llm import queries

if __name__ == "__main__":
    main(jobs=find_module_jobs(queries))
