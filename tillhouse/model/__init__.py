"""The data model: four cleaned Silver tables and the Gold star schema built on them."""
