"""Input tables, file formats and the history reader."""
