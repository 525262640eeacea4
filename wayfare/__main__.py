"""``python -m wayfare NAME ...`` runs one analysis; see ``wayfare.cli``."""

from wayfare.cli import main

main()
