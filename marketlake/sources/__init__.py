"""Readers and writers: raw exports, CSV scans and the partitioned daily lake."""
