from shelfwright.cli import main
from shelfwright.jobs import discover_jobs
from shelfwright.llm import queries

main(jobs=discover_jobs(queries))
