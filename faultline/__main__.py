"""Makes the package runnable with ``python -m faultline`` or ``spark-submit``."""

from faultline.cli import main

main()
