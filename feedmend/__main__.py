from feedmend.cli import main

main()
