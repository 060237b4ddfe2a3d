"""DataFrame-to-DataFrame transforms: typing, gold building, scoring and reports."""
