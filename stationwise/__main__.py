from stationwise.cli import main

main()
