"""Column expressions shared by loads and reports. All of them run in the JVM."""
