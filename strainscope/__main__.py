"""Entry point for ``python -m strainscope`` and ``spark-submit``."""

from strainscope.cli import main

main()
