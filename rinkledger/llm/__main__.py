from rinkledger.cli import main
from rinkledger.llm import jobs
from rinkledger.plans.catalog import discover_jobs

main(jobs=discover_jobs(jobs))
