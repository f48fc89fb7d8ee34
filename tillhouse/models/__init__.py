"""The fourteen models: four cleaned silver tables, a star schema and five marts."""
