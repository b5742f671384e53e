"""Relational operators that Spark lacks, or whose naive form would send a hot key to one task."""
