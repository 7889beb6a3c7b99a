"""Sales order analyses, trends, estimates and cleaning."""
