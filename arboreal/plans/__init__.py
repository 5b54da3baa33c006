"""The star, the reports and profiles over it, the whole-database jobs and their runnable entry functions."""
