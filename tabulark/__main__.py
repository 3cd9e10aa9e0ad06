from tabulark.cli import main

main()
