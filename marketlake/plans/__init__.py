"""Jobs built from the operators: the daily lake, lookup snapshots, the relational model and reports."""
