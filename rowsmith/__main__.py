from rowsmith.cli import main

main()
