"""``python -m wildgrid.llm <job> <arguments>`` runs a corpus job by name."""

from wildgrid.cli import main
from wildgrid.llm import queries

if __name__ == "__main__":
    main(jobs={name: getattr(queries, name) for name in queries.__all__})
