from rinkledger.cli import main

main()
