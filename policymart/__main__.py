"""CLI entry point for ``python -m policymart`` and spark-submit."""

from policymart.cli import main

if __name__ == "__main__":
    main()
