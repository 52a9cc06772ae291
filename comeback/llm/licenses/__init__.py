"""Licence detection for the files in a directory tree."""
