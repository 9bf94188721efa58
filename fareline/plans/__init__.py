"""End-to-end jobs and ready-made queries over a folder of tables."""
