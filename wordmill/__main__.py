from wordmill.cli import main

main()
