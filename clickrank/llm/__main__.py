"""``python -m clickrank.llm COMMAND`` runs one corpus job."""

from clickrank.cli import main
from clickrank.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])
