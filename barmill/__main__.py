from barmill.cli import main

main()
